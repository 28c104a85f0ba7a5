WITH counted AS (
    SELECT *
    FROM sensor_readings
    QUALIFY reading_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY reading_id, device_id, event_time, temperature, humidity, pressure, vibration
    )
)
$minute_windows
