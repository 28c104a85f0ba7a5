SELECT
    devices.location,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    count(*) AS anomaly_count,
    count(*) FILTER ($critical) AS critical_count,
    count(DISTINCT device_id) AS device_count
FROM $decoded_broker LEFT JOIN device_registry devices USING (device_id)
WHERE device_id IS NOT NULL AND $breach
GROUP BY devices.location, window_start
