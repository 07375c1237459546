WITH gone AS (
    SELECT customer_id
    FROM bronze_customers
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    HAVING first(_op ORDER BY _ingested_at DESC, _offset DESC, _partition DESC) = 'delete'
),
their_orders AS (
    SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IN (FROM gone)
),
marked AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, *, coalesce(customer_id IN (FROM gone), false) AS erased
    FROM bronze_customers
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, order_id AS row_id, *,
        coalesce(customer_id IN (FROM gone) OR order_id IN (FROM their_orders), false) AS erased
    FROM bronze_orders
)
SELECT table_name, row_id, customer_id, erased,
    if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, email) AS email, if(erased, NULL, mobile) AS mobile, if(erased, NULL, city) AS city,
    if(erased, NULL, street) AS street, if(erased, NULL, additional_info) AS additional_info,
    _op, _ingested_at, _partition, _offset
FROM marked
