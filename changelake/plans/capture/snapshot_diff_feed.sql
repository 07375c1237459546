WITH b AS (
    SELECT * FROM source_customers_prior EXCEPT SELECT * FROM source_customers
),
a AS (
    SELECT * FROM source_customers EXCEPT SELECT * FROM source_customers_prior
)
SELECT customer_id, CASE WHEN b.customer_id IS NULL THEN 'c' WHEN a.customer_id IS NULL THEN 'd' ELSE 'u' END AS op,
    b.first_name AS before_first_name, b.last_name AS before_last_name, b.email AS before_email,
    b.mobile AS before_mobile, b.city AS before_city, b.country AS before_country,
    b.created_at AS before_created_at, b.created_by AS before_created_by,
    b.modified_at AS before_modified_at, b.modified_by AS before_modified_by,
    a.first_name AS after_first_name, a.last_name AS after_last_name, a.email AS after_email,
    a.mobile AS after_mobile, a.city AS after_city, a.country AS after_country,
    a.created_at AS after_created_at, a.created_by AS after_created_by,
    a.modified_at AS after_modified_at, a.modified_by AS after_modified_by
FROM b FULL JOIN a USING (customer_id)
