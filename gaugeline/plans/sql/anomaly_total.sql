SELECT count(*) AS anomaly_count FROM anomaly_events
