WITH changes AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ingested_at) = 1
),
turns AS (
    SELECT * FROM changes
    WHERE item_id IS NOT NULL
    WINDOW w AS (PARTITION BY item_id ORDER BY _ingested_at, _offset, _partition)
    QUALIFY _op = 'delete'
        OR lag(_op, 1, 'delete') OVER w = 'delete'
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
),
intervals AS (
    SELECT *, lead(_ingested_at) OVER (PARTITION BY item_id ORDER BY _ingested_at, _offset, _partition) AS valid_to
    FROM turns
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at, _offset, _partition) AS INTEGER) AS version_no,
    unit_price, _ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM intervals
WHERE _op <> 'delete'
