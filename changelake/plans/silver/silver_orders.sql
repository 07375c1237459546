WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT order_id, customer_id, product_item_id, ordered_quantity, order_status, city, country,
    street, additional_info, created_at, created_by, modified_at, modified_by,
    _ingested_at AS status_updated_at, min(created_at) OVER (PARTITION BY order_id) AS order_created_at
FROM history
