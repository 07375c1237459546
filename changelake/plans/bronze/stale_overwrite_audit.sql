WITH landed AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, order_id AS row_id, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, item_id AS row_id, * FROM bronze_products
)
SELECT table_name, row_id, _partition, _offset AS winning_offset, _op AS winning_op,
    first_value(_offset) OVER by_offset AS highest_offset, first_value(_op) OVER by_offset AS highest_op
FROM landed
WHERE row_id IS NOT NULL
WINDOW by_offset AS (PARTITION BY table_name, row_id, _partition ORDER BY _offset DESC, _ingested_at DESC)
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
) = 1
    AND highest_offset > winning_offset
