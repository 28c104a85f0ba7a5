WITH anomalies AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
            + INTERVAL 30 SECONDS AS opens
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND $breach
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS episode
    FROM anomalies
)
SELECT
    device_id,
    min(event_time) AS first_at,
    max(event_time) AS last_at,
    count(*) AS anomaly_count,
    count(*) FILTER ($critical) AS critical_count,
    max(temperature) AS peak_temperature,
    max(vibration) AS peak_vibration
FROM numbered
GROUP BY device_id, episode
