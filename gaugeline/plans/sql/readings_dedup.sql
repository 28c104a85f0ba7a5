SELECT
    device_id, device_type, location, temperature, humidity, pressure, vibration,
    simulated_anomaly, reading_id, kafka_timestamp, event_time
FROM sensor_readings
QUALIFY reading_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY reading_id
    ORDER BY
        kafka_timestamp, event_time, device_id NULLS FIRST, device_type NULLS FIRST,
        location NULLS FIRST, temperature NULLS FIRST, humidity NULLS FIRST, pressure NULLS FIRST,
        vibration NULLS FIRST, simulated_anomaly NULLS FIRST
)
