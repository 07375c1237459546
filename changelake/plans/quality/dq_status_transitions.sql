WITH changes AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ingested_at) = 1
)
SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
    _ingested_at AS changed_at, _partition, _offset
FROM changes
WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at, _offset, _partition)
QUALIFY _op <> 'delete' AND lag(_op) OVER w <> 'delete' AND from_status <> to_status
    AND NOT (from_status = 'PENDING' AND to_status IN ('PROCESSING', 'CANCELLED'))
    AND NOT (from_status = 'PROCESSING' AND to_status IN ('SHIPPED', 'CANCELLED'))
    AND NOT (from_status = 'SHIPPED' AND to_status = 'DELIVERED')
