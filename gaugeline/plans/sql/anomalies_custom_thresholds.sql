SELECT
    device_id, event_time AS event_timestamp, temperature, humidity, pressure, vibration,
    'ANOMALY_DETECTED' AS anomaly_type,
    60::DOUBLE AS temp_threshold,
    70::DOUBLE AS vibration_threshold,
    CASE WHEN temperature > 60 AND vibration > 70 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM sensor_readings
WHERE device_id IS NOT NULL AND (temperature > 60 OR vibration > 70)
