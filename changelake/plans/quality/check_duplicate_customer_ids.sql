WITH customers AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT customer_id, count(*) AS cnt FROM customers GROUP BY ALL HAVING cnt > 1
