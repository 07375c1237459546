WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT order_id, order_status, _ingested_at AS status_updated_at, min(created_at) OVER () AS order_created_at
FROM history
WHERE order_id = 1
