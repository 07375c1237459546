WITH landed AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, order_id AS row_id, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, item_id AS row_id, * FROM bronze_products
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, category_id AS row_id, * FROM bronze_product_categories
    UNION ALL BY NAME SELECT 'products_x_category' AS table_name, item_id AS row_id, * FROM bronze_products_x_category
),
changes AS (
    SELECT *, row_id AS key_id, if(table_name = 'products_x_category', category_id, NULL) AS second_key_id
    FROM landed
    QUALIFY row_number() OVER (PARTITION BY table_name, _partition, _offset ORDER BY _ingested_at) = 1
)
SELECT table_name, _partition, _offset,
    CASE
        WHEN key_id IS NULL OR (table_name = 'products_x_category' AND second_key_id IS NULL) THEN 'null_key'
        WHEN _op = 'c' AND lag(_op) OVER w <> 'delete' THEN 'duplicate_key'
    END AS rule_name,
    key_id, second_key_id
FROM changes
WINDOW w AS (PARTITION BY table_name, key_id, second_key_id ORDER BY _ingested_at, _offset, _partition)
QUALIFY rule_name IS NOT NULL
