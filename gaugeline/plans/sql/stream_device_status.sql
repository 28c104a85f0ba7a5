WITH board AS (
    SELECT
        device_id, event_time, temperature, vibration,
        max(kafka_timestamp) OVER (PARTITION BY device_id) AS last_arrival
    FROM sensor_readings
    WHERE device_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id
        ORDER BY event_time DESC, kafka_timestamp DESC, temperature DESC, vibration DESC
    )
)
SELECT
    *,
    CASE
        WHEN last_arrival < max(last_arrival) OVER () - INTERVAL 24 HOURS THEN 'silent'
        WHEN $breach THEN 'alarm'
        ELSE 'normal'
    END AS status
FROM board
