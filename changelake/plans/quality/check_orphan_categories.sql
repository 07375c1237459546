WITH links AS (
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
SELECT category_id FROM links ANTI JOIN categories USING (category_id)
