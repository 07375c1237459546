WITH live AS (
    SELECT * FROM bronze_product_categories
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT category_id, category_name, created_at, created_by, modified_at, modified_by,
    _ingested_at AS last_seen_at
FROM live
