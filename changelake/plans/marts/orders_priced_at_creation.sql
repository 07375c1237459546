WITH current_orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
prices AS (
    SELECT item_id, unit_price, coalesce(modified_at, created_at) AS price_since
    FROM bronze_products
    WHERE _op <> 'delete' AND unit_price IS NOT NULL AND price_since IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id, price_since ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT order_id, product_item_id, created_at, ordered_quantity, unit_price, price_since,
    CAST(unit_price AS DECIMAL(38, 2)) * ordered_quantity AS order_value
FROM current_orders ASOF LEFT JOIN prices ON product_item_id = item_id AND created_at >= price_since
