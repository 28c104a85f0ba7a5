WITH readings AS (
    SELECT device_id, bool_or(transport = 'kafka') AS kafka, bool_or(transport = 'mqtt') AS mqtt
    FROM (
        SELECT device_id, reading_id, 'kafka' AS transport FROM $decoded_broker
        UNION ALL
        SELECT device_id, reading_id, 'mqtt' FROM $decoded_mqtt
    )
    WHERE device_id IS NOT NULL AND reading_id IS NOT NULL
    GROUP BY device_id, reading_id
)
SELECT
    device_id,
    count(*) FILTER (kafka AND mqtt) AS both_count,
    count(*) FILTER (NOT mqtt) AS kafka_only_count,
    count(*) FILTER (NOT kafka) AS mqtt_only_count
FROM readings
GROUP BY device_id
