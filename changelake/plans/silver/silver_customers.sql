WITH live AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 1
        AND _op <> 'delete'
)
SELECT customer_id, first_name, last_name, email, mobile, city, country, created_at, created_by,
    modified_at, modified_by, _ingested_at AS last_seen_at
FROM live
