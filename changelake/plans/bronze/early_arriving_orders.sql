WITH first_orders AS (
    SELECT order_id, customer_id, min(_ingested_at) AS order_seen_at
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
first_customers AS (
    SELECT customer_id, min(_ingested_at) AS customer_seen_at FROM bronze_customers GROUP BY ALL
)
SELECT *, date_diff('microsecond', order_seen_at, customer_seen_at) / 1e6 AS wait_seconds
FROM first_orders LEFT JOIN first_customers USING (customer_id)
WHERE customer_seen_at IS NULL OR customer_seen_at > order_seen_at
