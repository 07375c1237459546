WITH lake AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL AND _ingested_at < TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
settled AS (
    SELECT customer_id FROM (
        SELECT * FROM source_customers
        INTERSECT
        SELECT * EXCLUDE (_op, _ingested_at, _partition, _offset) FROM bronze_customers
        WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op <> 'delete'
    )
    UNION
    SELECT customer_id FROM bronze_customers ANTI JOIN source_customers USING (customer_id)
    WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op = 'delete' AND customer_id IS NOT NULL
),
compared AS (
    SELECT customer_id,
        CASE
            WHEN l.customer_id IS NULL THEN 'missing_in_lake'
            WHEN s.customer_id IS NULL THEN 'missing_in_source'
            ELSE 'different'
        END AS finding,
        concat_ws(',',
            if(s.first_name IS DISTINCT FROM l.first_name, 'first_name', NULL),
            if(s.last_name IS DISTINCT FROM l.last_name, 'last_name', NULL),
            if(s.email IS DISTINCT FROM l.email, 'email', NULL),
            if(s.mobile IS DISTINCT FROM l.mobile, 'mobile', NULL),
            if(s.city IS DISTINCT FROM l.city, 'city', NULL),
            if(s.country IS DISTINCT FROM l.country, 'country', NULL),
            if(s.created_at IS DISTINCT FROM l.created_at, 'created_at', NULL),
            if(s.created_by IS DISTINCT FROM l.created_by, 'created_by', NULL),
            if(s.modified_at IS DISTINCT FROM l.modified_at, 'modified_at', NULL),
            if(s.modified_by IS DISTINCT FROM l.modified_by, 'modified_by', NULL)
        ) AS differing
    FROM source_customers AS s FULL JOIN lake AS l USING (customer_id)
)
SELECT customer_id, finding, if(finding = 'different', differing, NULL) AS differing_columns,
    customer_id IN (SELECT customer_id FROM settled) AS arrived_later
FROM compared
WHERE finding <> 'different' OR differing <> ''
