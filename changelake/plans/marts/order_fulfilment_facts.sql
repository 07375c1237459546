WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT order_id,
    first(customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) AS customer_id,
    first(order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) AS latest_status,
    min(created_at) AS order_created_at,
    max(_ingested_at) FILTER (order_status = 'PENDING') AS pending_at,
    max(_ingested_at) FILTER (order_status = 'PROCESSING') AS processing_at,
    max(_ingested_at) FILTER (order_status = 'SHIPPED') AS shipped_at,
    max(_ingested_at) FILTER (order_status = 'DELIVERED') AS delivered_at,
    max(_ingested_at) FILTER (order_status = 'CANCELLED') AS cancelled_at,
    date_diff('microsecond', order_created_at, delivered_at) / 1e6 AS seconds_to_delivery
FROM history
WHERE order_id IS NOT NULL
GROUP BY order_id
