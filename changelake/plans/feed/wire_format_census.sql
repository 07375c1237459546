WITH classified AS (
    SELECT topic, octet_length(msg_value) AS size,
        CASE
            WHEN size IS NULL THEN 'null'
            WHEN size = 0 THEN 'empty'
            WHEN NOT starts_with(hex(msg_value), '00') THEN 'json'
            WHEN size < 5 THEN 'short_frame'
            ELSE 'avro'
        END AS wire_format,
        CASE WHEN wire_format = 'avro' THEN CAST('0x' || substring(hex(msg_value), 3, 8) AS BIGINT) END AS schema_id
    FROM cdc_messages
)
SELECT topic, wire_format, schema_id, subject, schema_version, count(*) AS messages,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes
FROM classified LEFT JOIN schema_registry USING (schema_id)
GROUP BY ALL
