SELECT device_id, event_timestamp, temperature, vibration, anomaly_type, severity
FROM anomaly_events
WHERE event_timestamp >= (SELECT max(event_timestamp) FROM anomaly_events) - INTERVAL 24 HOURS
ORDER BY event_timestamp DESC
