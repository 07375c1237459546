WITH kept AS (
    SELECT order_id, customer_id, product_item_id, ordered_quantity, order_status, city, country,
        street, additional_info, created_at, created_by, modified_at, modified_by, _op,
        max(_ingested_at) AS _ingested_at, _partition, _offset
    FROM bronze_orders
    GROUP BY ALL
)
SELECT *, strftime(_ingested_at, 'year=%Y/month=%m/day=%d/hour=%H') AS folder FROM kept
