SELECT
    reading_id, device_id, event_time, kafka_timestamp, temperature, humidity, pressure, vibration,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    epoch_us(kafka_timestamp) - epoch_us(window_end) - 120000000 AS overdue_us
FROM sensor_readings
WHERE device_id IS NOT NULL AND overdue_us > 0
