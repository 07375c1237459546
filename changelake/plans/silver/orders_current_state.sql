WITH live AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT order_id, customer_id, product_item_id, ordered_quantity, order_status, city, country,
    street, additional_info, created_at, created_by, modified_at, modified_by,
    _ingested_at AS last_seen_at
FROM live
