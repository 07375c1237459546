WITH customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
current_orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT c.customer_id, first_name || ' ' || last_name AS full_name, count(o.customer_id) AS order_count,
    count(*) FILTER (order_status = 'DELIVERED') AS delivered,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
    count(DISTINCT product_item_id) AS distinct_products, CAST(coalesce(sum(ordered_quantity), 0) AS BIGINT) AS units,
    min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM customers AS c LEFT JOIN current_orders AS o ON o.customer_id = c.customer_id
GROUP BY ALL
