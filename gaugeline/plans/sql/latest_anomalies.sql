SELECT device_id, event_timestamp, temperature, vibration, anomaly_type, severity
FROM anomaly_events
ORDER BY event_timestamp DESC, device_id, id
LIMIT 20
