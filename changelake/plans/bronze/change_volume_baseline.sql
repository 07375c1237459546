WITH landed AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM bronze_product_categories
    UNION ALL BY NAME SELECT 'products_x_category' AS table_name, * FROM bronze_products_x_category
),
counts AS (
    SELECT table_name, date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS n FROM landed GROUP BY ALL
),
hours AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS ingest_hour
    FROM (SELECT DISTINCT CAST(CAST(ingest_hour AS DATE) AS TIMESTAMP) AS midnight FROM counts)
),
grid AS (
    SELECT ingest_hour,
        unnest(['customers', 'orders', 'products', 'product_categories', 'products_x_category']) AS table_name
    FROM hours
)
SELECT table_name, ingest_hour, coalesce(n, 0) AS row_count,
    median(row_count) OVER (PARTITION BY table_name, hour(ingest_hour)) AS usual_rows,
    row_count / nullif(usual_rows, 0) AS volume_ratio
FROM grid LEFT JOIN counts USING (table_name, ingest_hour)
