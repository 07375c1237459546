WITH landed AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM bronze_product_categories
    UNION ALL BY NAME SELECT 'products_x_category' AS table_name, * FROM bronze_products_x_category
)
SELECT table_name, _partition,
    lag(_offset) OVER (PARTITION BY table_name, _partition ORDER BY _offset) + 1 AS gap_start,
    _offset - 1 AS gap_end, _offset - gap_start AS missing_offsets
FROM landed
QUALIFY missing_offsets > 0
