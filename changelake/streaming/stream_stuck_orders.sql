WITH current_orders AS (
    SELECT * FROM bronze_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT order_id, customer_id, order_status, _ingested_at AS last_seen_at,
    date_sub('hour', _ingested_at, (SELECT max(b._ingested_at) FROM bronze_orders AS b)) AS idle_hours
FROM current_orders
WHERE order_status IN ('PENDING', 'PROCESSING', 'SHIPPED') AND idle_hours >= 48
