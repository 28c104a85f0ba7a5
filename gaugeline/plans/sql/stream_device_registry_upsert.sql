SELECT
    device_id,
    coalesce(any_value(device_type ORDER BY seen_at DESC, device_type DESC), 'generic-sensor')
        AS device_type,
    any_value(location ORDER BY seen_at DESC, location DESC) AS location,
    min(first_seen) AS first_seen,
    max(seen_at) AS last_seen
FROM (
    SELECT device_id, device_type, location, first_seen, last_seen AS seen_at FROM device_registry
    UNION ALL
    SELECT device_id, device_type, location, event_time, event_time FROM $decoded_broker
)
WHERE device_id IS NOT NULL
GROUP BY device_id
