WITH kept AS (
    SELECT * FROM bronze_products
    WHERE _ingested_at < TIMESTAMP '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT * FROM kept
UNION
SELECT * FROM bronze_products WHERE _ingested_at >= TIMESTAMP '2024-12-23'
