WITH changes AS (
    SELECT * FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ingested_at) = 1
),
turns AS (
    SELECT * FROM changes
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at, _offset, _partition)
    QUALIFY _op = 'delete'
        OR lag(_op, 1, 'delete') OVER w = 'delete'
        OR first_name IS DISTINCT FROM lag(first_name) OVER w
        OR last_name IS DISTINCT FROM lag(last_name) OVER w
        OR email IS DISTINCT FROM lag(email) OVER w
        OR mobile IS DISTINCT FROM lag(mobile) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w
        OR country IS DISTINCT FROM lag(country) OVER w
),
intervals AS (
    SELECT *, lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at, _offset, _partition) AS valid_to
    FROM turns
)
SELECT customer_id,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at, _offset, _partition) AS INTEGER)
        AS version_no,
    first_name, last_name, email, mobile, city, country,
    _ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM intervals
WHERE _op <> 'delete'
