SELECT
    device_id,
    coalesce(any_value(device_type ORDER BY event_time DESC, device_type DESC), 'generic-sensor')
        AS device_type,
    any_value(location ORDER BY event_time DESC, location DESC) AS location,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM sensor_readings
WHERE device_id IS NOT NULL
GROUP BY device_id
