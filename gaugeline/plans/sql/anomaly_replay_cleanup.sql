SELECT
    id, device_id, event_timestamp, temperature, humidity, pressure, vibration, anomaly_type,
    temp_threshold, vibration_threshold, severity, batch_id, ingested_at,
    count(*) OVER copies AS copy_count
FROM anomaly_events
WINDOW copies AS (
    PARTITION BY
        device_id, event_timestamp, temperature, humidity, pressure, vibration, anomaly_type,
        temp_threshold, vibration_threshold, severity
)
QUALIFY row_number() OVER (copies ORDER BY ingested_at, id) = 1
