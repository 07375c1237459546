WITH customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
history AS (
    SELECT * FROM bronze_orders
    WHERE _op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
categories AS (
    SELECT * FROM bronze_product_categories
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
links AS (
    SELECT * FROM bronze_products_x_category
    QUALIFY row_number() OVER (
        PARTITION BY item_id, category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
        AND _op <> 'delete'
),
dangling(relation_name, missing_id, parent_deleted) AS (
    SELECT 'orders.customer_id', c.customer_id,
        EXISTS (SELECT 1 FROM bronze_customers AS b WHERE b.customer_id = c.customer_id)
    FROM history AS c ANTI JOIN customers AS p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'orders.product_item_id', c.product_item_id,
        EXISTS (SELECT 1 FROM bronze_products AS b WHERE b.item_id = c.product_item_id)
    FROM history AS c ANTI JOIN products AS p ON p.item_id = c.product_item_id
    UNION ALL
    SELECT 'products_x_category.item_id', c.item_id,
        EXISTS (SELECT 1 FROM bronze_products AS b WHERE b.item_id = c.item_id)
    FROM links AS c ANTI JOIN products AS p ON p.item_id = c.item_id
    UNION ALL
    SELECT 'products_x_category.category_id', c.category_id,
        EXISTS (SELECT 1 FROM bronze_product_categories AS b WHERE b.category_id = c.category_id)
    FROM links AS c ANTI JOIN categories AS p ON p.category_id = c.category_id
)
SELECT relation_name, missing_id, count(*) AS child_rows, parent_deleted
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
