WITH links AS (
    SELECT * FROM bronze_products_x_category
    QUALIFY row_number() OVER (
        PARTITION BY item_id, category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
        AND _op <> 'delete'
),
products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT item_id FROM links ANTI JOIN products USING (item_id)
