SELECT
    id, events.device_id, event_timestamp, temperature, vibration, severity, device_type, location,
    devices.device_id IS NOT NULL AS registered
FROM anomaly_events events
LEFT JOIN device_registry devices ON devices.device_id = events.device_id
