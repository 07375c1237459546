WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
),
steps AS (
    SELECT lag(order_status) OVER w AS from_status, order_status AS to_status,
        date_diff('microsecond', lag(_ingested_at) OVER w, _ingested_at) / 1e6 AS duration
    FROM history
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at, _offset, _partition)
    QUALIFY from_status IS NOT NULL
)
SELECT from_status, to_status, count(*) AS moves, avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
    list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_seconds
FROM steps
GROUP BY from_status, to_status
