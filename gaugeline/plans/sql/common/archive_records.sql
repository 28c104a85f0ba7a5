(
    WITH texts AS (SELECT *, line_text AS body FROM archive_lines WHERE starts_with(s3_key, 'raw/'))
    SELECT
        *,
        timezone('UTC', try_cast(doc ->> 'kafka_timestamp' AS TIMESTAMP)) AS kafka_timestamp,
        timezone('UTC', try_cast(doc ->> 'event_time' AS TIMESTAMP)) AS event_time
    FROM ($json_fields)
    WHERE doc IS NOT NULL
)
