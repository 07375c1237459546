WITH dates AS (
    SELECT DISTINCT CAST(_ingested_at AS DATE) AS state_date FROM bronze_orders
),
states AS (
    SELECT * FROM dates JOIN bronze_orders ON CAST(_ingested_at AS DATE) <= state_date
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state_date, order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
        AND _op <> 'delete'
)
SELECT state_date, order_status, count(*) AS order_count, CAST(coalesce(sum(ordered_quantity), 0) AS BIGINT) AS units
FROM states
GROUP BY ALL
