SELECT device_id, count(*) AS anomaly_count, max(event_timestamp) AS last_anomaly_at
FROM anomaly_events
GROUP BY device_id
ORDER BY anomaly_count DESC, device_id
