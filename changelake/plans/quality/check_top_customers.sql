WITH customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
),
counts AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count FROM history GROUP BY ALL
)
SELECT customer_id, first_name || ' ' || last_name AS full_name, order_count
FROM customers JOIN counts USING (customer_id)
ORDER BY order_count DESC, customer_id
LIMIT 5
