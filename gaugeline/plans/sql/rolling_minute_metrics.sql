SELECT DISTINCT ON (device_id, event_time)
    device_id,
    event_time,
    count(*) OVER span AS reading_count,
    avg(temperature) FILTER (isfinite(temperature)) OVER span AS avg_temperature,
    max(temperature) FILTER (isfinite(temperature)) OVER span AS max_temperature,
    avg(vibration) FILTER (isfinite(vibration)) OVER span AS avg_vibration,
    max(vibration) FILTER (isfinite(vibration)) OVER span AS max_vibration
FROM sensor_readings
WHERE device_id IS NOT NULL
WINDOW span AS (
    PARTITION BY device_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
)
