WITH live AS (
    SELECT * FROM bronze_products
    WHERE _ingested_at <= TIMESTAMP '2024-12-19 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT item_id, product_name, quantity AS current_stock, unit_price, created_at, created_by,
    modified_at, modified_by, _ingested_at AS last_seen_at
FROM live
