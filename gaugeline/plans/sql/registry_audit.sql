WITH reported AS (
    SELECT
        device_id,
        (max({'at': event_time, 'text': device_type}) FILTER (device_type IS NOT NULL)).text
            AS reported_type,
        (max({'at': event_time, 'text': location}) FILTER (location IS NOT NULL)).text
            AS reported_location
    FROM sensor_readings
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT
    device_id,
    CASE
        WHEN known.device_id IS NULL THEN 'unregistered'
        WHEN reported.device_id IS NULL THEN 'not_reporting'
        WHEN coalesce(reported_location, location) IS DISTINCT FROM location THEN 'location_differs'
        WHEN reported_type <> device_type THEN 'type_differs'
    END AS finding,
    device_type AS registered_type,
    reported_type,
    location AS registered_location,
    reported_location
FROM device_registry known FULL JOIN reported USING (device_id)
WHERE finding IS NOT NULL
