WITH landed AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, order_id AS row_id, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, item_id AS row_id, * FROM bronze_products
)
SELECT DISTINCT table_name, row_id, _op, _ingested_at, _partition, _offset,
    (_op = 'c' AND created_at IS NULL) OR (_op = 'u' AND modified_at IS NULL) AS time_missing,
    (_op = 'c' AND created_by IS NULL) OR (_op = 'u' AND modified_by IS NULL) AS user_missing
FROM landed
WHERE time_missing OR user_missing
