SELECT
    device_id, device_type, location, temperature, humidity, pressure, vibration,
    simulated_anomaly, reading_id, received_at, event_time
FROM $decoded_mqtt
WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY received_at) = 1
