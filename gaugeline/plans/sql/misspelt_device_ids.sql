WITH strangers AS (
    SELECT device_id, count(*) AS reading_count, max(kafka_timestamp) AS last_arrival
    FROM sensor_readings ANTI JOIN device_registry USING (device_id)
    GROUP BY device_id
)
SELECT strangers.*, min(known.device_id) AS registered_id, count(*) AS match_count
FROM strangers
JOIN device_registry known
    ON lower(trim(known.device_id, ' ')) = lower(trim(strangers.device_id, ' '))
GROUP BY ALL
