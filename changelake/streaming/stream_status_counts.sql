WITH current_orders AS (
    SELECT * FROM bronze_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT order_status, count(*) AS order_count, CAST(coalesce(sum(ordered_quantity), 0) AS BIGINT) AS units
FROM current_orders
GROUP BY ALL
