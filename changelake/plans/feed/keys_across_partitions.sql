WITH bronze(table_name, row_id, _partition, _ingested_at) AS (
    SELECT 'customers', customer_id, _partition, _ingested_at FROM bronze_customers
    UNION ALL SELECT 'orders', order_id, _partition, _ingested_at FROM bronze_orders
    UNION ALL SELECT 'products', item_id, _partition, _ingested_at FROM bronze_products
)
SELECT table_name, row_id, min(_partition) AS lowest_partition, max(_partition) AS highest_partition,
    count(*) AS changes, max(_ingested_at) AS last_seen_at
FROM bronze
WHERE row_id IS NOT NULL AND _partition >= 0
GROUP BY ALL
HAVING count(DISTINCT _partition) > 1
