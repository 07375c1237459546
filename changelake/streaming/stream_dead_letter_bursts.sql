WITH marked AS (
    SELECT *,
        msg_timestamp > lag(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) + INTERVAL 5 MINUTE
            AS starts
    FROM dlq_messages
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS burst FROM marked
)
SELECT topic, min(msg_timestamp) AS burst_start, max(msg_timestamp) AS burst_end, count(*) AS letters,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS total_bytes
FROM numbered
GROUP BY topic, burst
