WITH changes AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ingested_at) = 1
),
movements AS (
    SELECT *, CAST(quantity AS BIGINT) - lag(quantity, 1, quantity) OVER w AS movement
    FROM changes
    WHERE item_id IS NOT NULL AND quantity IS NOT NULL AND _op <> 'delete'
    WINDOW w AS (PARTITION BY item_id ORDER BY _ingested_at, _offset, _partition)
)
SELECT item_id, CAST(_ingested_at AS DATE) AS stock_date, count(*) AS changes,
    CAST(sum(if(movement > 0, movement, 0)) AS BIGINT) AS units_in,
    CAST(sum(if(movement < 0, -movement, 0)) AS BIGINT) AS units_out,
    last(quantity ORDER BY _ingested_at, _offset, _partition) AS closing_stock
FROM movements
GROUP BY ALL
