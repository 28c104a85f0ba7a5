SELECT
    reading_id, device_id, event_time, kafka_timestamp,
    CASE
        WHEN device_id IS NULL THEN 'device_id_null'
        WHEN length(device_id) > 64 THEN 'device_id_too_long'
        WHEN length(device_type) > 64 THEN 'device_type_too_long'
        WHEN length(location) > 128 THEN 'location_too_long'
    END AS reason,
    CASE reason
        WHEN 'device_id_too_long' THEN length(device_id)
        WHEN 'device_type_too_long' THEN length(device_type)
        WHEN 'location_too_long' THEN length(location)
    END AS found_length
FROM sensor_readings
WHERE reason IS NOT NULL
