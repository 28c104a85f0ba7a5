(
    SELECT * FROM anomaly_events
    WHERE length(device_id) <= 64 AND length(anomaly_type) <= 64 AND length(severity) <= 16
)
