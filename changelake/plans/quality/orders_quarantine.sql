WITH history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
),
customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
judged AS (
    SELECT o.order_id, o.order_status,
        concat_ws(',',
            CASE
                WHEN o.order_id IS NULL OR o.customer_id IS NULL OR o.product_item_id IS NULL
                    OR o.ordered_quantity IS NULL
                    OR o.order_status IS NULL OR o.created_at IS NULL OR o.created_by IS NULL
                THEN 'null_value'
            END,
            CASE
                WHEN o.order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
                THEN 'bad_status'
            END,
            CASE WHEN o.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown_customer' END,
            CASE WHEN o.product_item_id IS NOT NULL AND p.item_id IS NULL THEN 'unknown_product' END
        ) AS broken_rules
    FROM history AS o
    LEFT JOIN customers AS c ON c.customer_id = o.customer_id
    LEFT JOIN products AS p ON p.item_id = o.product_item_id
)
SELECT order_id, order_status, if(broken_rules = '', 'clean', 'quarantine') AS destination, broken_rules
FROM judged
