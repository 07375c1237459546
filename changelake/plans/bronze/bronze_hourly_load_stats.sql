WITH landed AS (
    SELECT 'customers' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM bronze_product_categories
    UNION ALL BY NAME SELECT 'products_x_category' AS table_name, * FROM bronze_products_x_category
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, _partition, _offset ORDER BY _ingested_at) AS delivery
    FROM landed
)
SELECT table_name, date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS row_count,
    count(*) FILTER (_op = 'r') AS snapshots,
    count(*) FILTER (_op = 'c') AS inserts,
    count(*) FILTER (_op = 'u') AS updates,
    count(*) FILTER (_op = 'delete') AS deletes,
    count(*) FILTER (_op NOT IN ('r', 'c', 'u', 'delete')) AS other_ops,
    count(*) FILTER (delivery > 1) AS redelivered
FROM numbered
GROUP BY ALL
