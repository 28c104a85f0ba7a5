device_id, event_time AS event_timestamp, temperature, humidity, pressure, vibration,
'ANOMALY_DETECTED' AS anomaly_type,
85::DOUBLE AS temp_threshold,
90::DOUBLE AS vibration_threshold,
CASE WHEN $critical THEN 'CRITICAL' ELSE 'HIGH' END AS severity
