WITH lake AS (
    SELECT * FROM bronze_products
    WHERE item_id IS NOT NULL AND _ingested_at < TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
settled AS (
    SELECT item_id FROM (
        SELECT * FROM source_products
        INTERSECT
        SELECT * EXCLUDE (_op, _ingested_at, _partition, _offset) FROM bronze_products
        WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op <> 'delete'
    )
    UNION
    SELECT item_id FROM bronze_products ANTI JOIN source_products USING (item_id)
    WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op = 'delete' AND item_id IS NOT NULL
),
compared AS (
    SELECT item_id,
        CASE
            WHEN l.item_id IS NULL THEN 'missing_in_lake'
            WHEN s.item_id IS NULL THEN 'missing_in_source'
            ELSE 'different'
        END AS finding,
        concat_ws(',',
            if(s.product_name IS DISTINCT FROM l.product_name, 'product_name', NULL),
            if(s.quantity IS DISTINCT FROM l.quantity, 'quantity', NULL),
            if(s.unit_price IS DISTINCT FROM l.unit_price, 'unit_price', NULL),
            if(s.created_at IS DISTINCT FROM l.created_at, 'created_at', NULL),
            if(s.created_by IS DISTINCT FROM l.created_by, 'created_by', NULL),
            if(s.modified_at IS DISTINCT FROM l.modified_at, 'modified_at', NULL),
            if(s.modified_by IS DISTINCT FROM l.modified_by, 'modified_by', NULL)
        ) AS differing
    FROM source_products AS s FULL JOIN lake AS l USING (item_id)
)
SELECT item_id, finding, if(finding = 'different', differing, NULL) AS differing_columns,
    item_id IN (SELECT item_id FROM settled) AS arrived_later
FROM compared
WHERE finding <> 'different' OR differing <> ''
