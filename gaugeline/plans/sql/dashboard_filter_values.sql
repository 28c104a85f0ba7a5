SELECT
    filter_name,
    filter_value,
    count(DISTINCT choices.device_id) AS device_count,
    count(DISTINCT events.device_id) AS alarmed_device_count,
    count(events.id) AS anomaly_count
FROM (
    SELECT device_id, 'device_type' AS filter_name, device_type AS filter_value FROM device_registry
    UNION ALL
    SELECT device_id, 'location', location FROM device_registry WHERE location IS NOT NULL
) choices
LEFT JOIN anomaly_events events ON events.device_id = choices.device_id
GROUP BY filter_name, filter_value
