WITH products AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
),
totals AS (
    SELECT min(unit_price) AS min_price, max(unit_price) AS max_price, count(*) AS total_products,
        sum(CAST(unit_price * 100 AS BIGINT)) AS hundredths, nullif(count(unit_price), 0) AS priced
    FROM products
)
SELECT min_price, max_price,
    CAST(sign(hundredths) * ((2 * abs(hundredths) + priced) // (2 * priced)) * 0.01 AS DECIMAL(10, 2)) AS avg_price,
    total_products
FROM totals
