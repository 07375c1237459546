WITH later AS (
    SELECT * FROM bronze_products
    WHERE item_id IS NOT NULL AND _ingested_at >= TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
),
healed AS (
    SELECT *, 'feed' AS origin FROM later WHERE _op <> 'delete'
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-12-23' AS _ingested_at, 'snapshot' AS origin
    FROM source_products ANTI JOIN later USING (item_id)
)
SELECT item_id, product_name, quantity AS current_stock, unit_price, created_at, created_by,
    modified_at, modified_by, _ingested_at AS last_seen_at, origin
FROM healed
