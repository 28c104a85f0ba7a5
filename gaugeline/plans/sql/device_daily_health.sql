WITH messages AS (
    SELECT
        * EXCLUDE (location),
        timezone('UTC', kafka_timestamp)::DATE AS report_date,
        reading_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY device_id, report_date, reading_id
            ORDER BY kafka_timestamp, kafka_partition, kafka_offset
        ) AS counts
    FROM $decoded_broker
    WHERE device_id IS NOT NULL
)
SELECT
    device_id,
    report_date,
    location,
    count(*) AS message_count,
    count(*) FILTER (counts) AS reading_count,
    count(*) FILTER (counts AND $breach) AS anomaly_count,
    count(*) FILTER (counts AND kafka_timestamp > event_time + INTERVAL 2 MINUTES) AS late_count,
    count(*) FILTER (counts AND temperature + humidity + pressure + vibration IS NULL)
        AS incomplete_count,
    avg(temperature) FILTER (counts AND isfinite(temperature)) AS avg_temperature
FROM messages LEFT JOIN device_registry USING (device_id)
GROUP BY device_id, report_date, location
