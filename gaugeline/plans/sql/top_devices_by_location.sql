SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, device_id))::INT AS device_rank,
    device_id,
    count(*) AS anomaly_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_count,
    max(event_timestamp) AS last_anomaly_at
FROM anomaly_events LEFT JOIN device_registry USING (device_id)
GROUP BY location, device_id
QUALIFY device_rank <= 3
