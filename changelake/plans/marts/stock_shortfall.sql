WITH products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
current_orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
demand AS (
    SELECT product_item_id AS item_id, count(*) AS open_orders,
        CAST(coalesce(sum(ordered_quantity), 0) AS BIGINT) AS open_units
    FROM current_orders
    WHERE order_status IN ('PENDING', 'PROCESSING')
    GROUP BY ALL
)
SELECT item_id, product_name, quantity AS current_stock, open_orders, open_units, open_units - quantity AS shortfall
FROM products JOIN demand USING (item_id)
WHERE open_units > quantity
