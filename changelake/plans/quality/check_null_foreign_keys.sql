WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT count(*) FILTER (customer_id IS NULL OR product_item_id IS NULL) AS bad_rows FROM history
