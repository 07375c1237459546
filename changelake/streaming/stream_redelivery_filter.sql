SELECT DISTINCT * EXCLUDE (_ingested_at) FROM bronze_orders
