WITH synced AS (
    SELECT * FROM bronze_products_x_category
    WHERE _ingested_at < TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (
        PARTITION BY item_id, category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
        AND _op <> 'delete'
),
newest AS (
    SELECT * FROM bronze_products_x_category
    QUALIFY row_number() OVER (
        PARTITION BY item_id, category_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC
    ) = 1
)
SELECT item_id, category_id, if(_op = 'delete', 'removed', 'added') AS net_change, _ingested_at AS changed_at
FROM newest AS n
WHERE (_op = 'delete') = EXISTS (
    SELECT 1 FROM synced AS s
    WHERE s.item_id IS NOT DISTINCT FROM n.item_id AND s.category_id IS NOT DISTINCT FROM n.category_id
)
