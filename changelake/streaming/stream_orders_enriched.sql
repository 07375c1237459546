WITH customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT order_id, o.customer_id, product_item_id, ordered_quantity, o._ingested_at,
    first_name || ' ' || last_name AS full_name, product_name, unit_price,
    CAST(unit_price AS DECIMAL(38, 2)) * ordered_quantity AS order_value
FROM bronze_orders AS o
LEFT JOIN customers AS c ON c.customer_id = o.customer_id
LEFT JOIN products AS p ON p.item_id = o.product_item_id
WHERE o._op = 'c'
