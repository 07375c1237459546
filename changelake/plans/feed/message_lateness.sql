WITH timed AS (
    SELECT topic, msg_timestamp,
        epoch(max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - msg_timestamp)
            AS seconds_late
    FROM cdc_messages
    WHERE topic IN (
        'cdc.APP.CUSTOMERS', 'cdc.APP.ORDERS', 'cdc.APP.PRODUCTS',
        'cdc.APP.PRODUCT_CATEGORIES', 'cdc.APP.PRODUCTS_X_CATEGORY'
    )
)
SELECT topic, CAST(msg_timestamp AS DATE) AS sent_date, count(*) AS messages,
    count(*) FILTER (seconds_late > 0) AS late,
    count(*) FILTER (seconds_late > 3600) AS late_over_an_hour,
    max(seconds_late) AS max_seconds_late
FROM timed
GROUP BY ALL
