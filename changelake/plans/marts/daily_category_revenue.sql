WITH current_orders AS (
    SELECT * FROM bronze_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
links AS (
    SELECT * FROM bronze_products_x_category
    QUALIFY row_number() OVER (
        PARTITION BY item_id, category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
        AND _op <> 'delete'
),
categories AS (
    SELECT * FROM bronze_product_categories
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT CAST(o.created_at AS DATE) AS order_date, c.category_id, c.category_name, count(*) AS order_count,
    CAST(coalesce(sum(ordered_quantity), 0) AS BIGINT) AS units,
    coalesce(sum(CAST(unit_price AS DECIMAL(38, 2)) * ordered_quantity), 0) AS revenue
FROM current_orders AS o
JOIN products AS p ON p.item_id = o.product_item_id
JOIN links AS l ON l.item_id = p.item_id
JOIN categories AS c ON c.category_id = l.category_id
WHERE o.created_at IS NOT NULL AND order_status IS DISTINCT FROM 'CANCELLED'
GROUP BY ALL
