WITH landed AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM bronze_product_categories
)
SELECT DISTINCT table_name, _ingested_at, _partition, _offset, column_name, found_size,
    CAST(most AS BIGINT) AS size_limit
FROM landed, LATERAL (VALUES
    ('mobile', length(mobile), 20),
    ('order_status', length(order_status), 20),
    ('first_name', length(first_name), 50),
    ('last_name', length(last_name), 50),
    ('city', length(city), 50),
    ('country', length(country), 50),
    ('created_by', length(created_by), 50),
    ('modified_by', length(modified_by), 50),
    ('email', length(email), 100),
    ('street', length(street), 100),
    ('category_name', length(category_name), 100),
    ('product_name', length(product_name), 200),
    ('additional_info', length(additional_info), 500),
    ('quantity', abs(CAST(quantity AS BIGINT)), 99999),
    ('ordered_quantity', abs(CAST(ordered_quantity AS BIGINT)), 99999)
) AS sizes(column_name, found_size, most)
WHERE found_size > most
