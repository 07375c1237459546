WITH bronze AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, order_id AS row_id, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, item_id AS row_id, * FROM bronze_products
),
changes AS (
    SELECT table_name, row_id, _op, _ingested_at, _partition, _offset,
        struct_pack(*COLUMNS(* EXCLUDE (_ingested_at, _partition, _offset))) AS content
    FROM bronze
    QUALIFY row_number() OVER (PARTITION BY table_name, _partition, _offset ORDER BY _ingested_at) = 1
)
SELECT table_name, row_id, _op, _partition, _offset,
    lag(_partition) OVER history AS original_partition, lag(_offset) OVER history AS original_offset
FROM changes
WHERE row_id IS NOT NULL
WINDOW history AS (PARTITION BY table_name, row_id ORDER BY _ingested_at, _offset, _partition)
QUALIFY content IS NOT DISTINCT FROM lag(content) OVER history
