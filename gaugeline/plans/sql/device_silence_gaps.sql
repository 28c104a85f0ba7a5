SELECT
    device_id,
    lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS silent_from,
    event_time AS silent_until,
    epoch_us(event_time) - epoch_us(silent_from) AS silence_us
FROM sensor_readings
WHERE device_id IS NOT NULL
QUALIFY silence_us > 120000000
