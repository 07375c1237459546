WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
),
deletes AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op = 'delete'
)
SELECT order_id, d.customer_id, d.order_status AS last_status, d._ingested_at AS deleted_at, count(*) AS silver_rows
FROM deletes AS d JOIN history USING (order_id)
GROUP BY ALL
