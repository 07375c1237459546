WITH products AS (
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
SELECT p.item_id, product_name, unit_price, quantity AS current_stock, count(c.category_id) AS category_count,
    coalesce(string_agg(category_name, '|' ORDER BY c.category_id), '') AS category_names
FROM products AS p
LEFT JOIN links AS l ON l.item_id = p.item_id
LEFT JOIN categories AS c ON c.category_id = l.category_id
GROUP BY ALL
