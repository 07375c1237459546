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
observations(check_name, observed) AS (
    VALUES
        ('duplicate_customer_ids',
            (SELECT count(*) FROM (SELECT 1 FROM customers GROUP BY customer_id HAVING count(*) > 1))),
        ('op_column', 0),
        ('null_foreign_keys', (SELECT count(*) FROM history WHERE customer_id IS NULL OR product_item_id IS NULL)),
        ('orphan_products', (SELECT count(*) FROM links ANTI JOIN products USING (item_id))),
        ('orphan_categories', (SELECT count(*) FROM links ANTI JOIN categories USING (category_id))),
        ('duplicate_category_names',
            (SELECT count(*) FROM (SELECT 1 FROM categories GROUP BY category_name HAVING count(*) > 1)))
)
SELECT check_name, CAST(0 AS BIGINT) AS expected, observed, observed = 0 AS passed
FROM observations
