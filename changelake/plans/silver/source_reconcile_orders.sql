WITH lake AS (
    SELECT * FROM bronze_orders
    WHERE order_id IS NOT NULL AND _ingested_at < TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
settled AS (
    SELECT order_id FROM (
        SELECT * FROM source_orders
        INTERSECT
        SELECT * EXCLUDE (_op, _ingested_at, _partition, _offset) FROM bronze_orders
        WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op <> 'delete'
    )
    UNION
    SELECT order_id FROM bronze_orders ANTI JOIN source_orders USING (order_id)
    WHERE _ingested_at >= TIMESTAMP '2024-12-23' AND _op = 'delete' AND order_id IS NOT NULL
),
compared AS (
    SELECT order_id,
        CASE
            WHEN l.order_id IS NULL THEN 'missing_in_lake'
            WHEN s.order_id IS NULL THEN 'missing_in_source'
            ELSE 'different'
        END AS finding,
        concat_ws(',',
            if(s.customer_id IS DISTINCT FROM l.customer_id, 'customer_id', NULL),
            if(s.product_item_id IS DISTINCT FROM l.product_item_id, 'product_item_id', NULL),
            if(s.ordered_quantity IS DISTINCT FROM l.ordered_quantity, 'ordered_quantity', NULL),
            if(s.order_status IS DISTINCT FROM l.order_status, 'order_status', NULL),
            if(s.city IS DISTINCT FROM l.city, 'city', NULL),
            if(s.country IS DISTINCT FROM l.country, 'country', NULL),
            if(s.street IS DISTINCT FROM l.street, 'street', NULL),
            if(s.additional_info IS DISTINCT FROM l.additional_info, 'additional_info', NULL),
            if(s.created_at IS DISTINCT FROM l.created_at, 'created_at', NULL),
            if(s.created_by IS DISTINCT FROM l.created_by, 'created_by', NULL),
            if(s.modified_at IS DISTINCT FROM l.modified_at, 'modified_at', NULL),
            if(s.modified_by IS DISTINCT FROM l.modified_by, 'modified_by', NULL)
        ) AS differing
    FROM source_orders AS s FULL JOIN lake AS l USING (order_id)
)
SELECT order_id, finding, if(finding = 'different', differing, NULL) AS differing_columns,
    order_id IN (SELECT order_id FROM settled) AS arrived_later
FROM compared
WHERE finding <> 'different' OR differing <> ''
