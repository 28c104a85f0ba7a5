SELECT
    CASE grouping(devices.location, devices.device_type)
        WHEN 0 THEN 'location_type' WHEN 1 THEN 'location' ELSE 'fleet'
    END AS rollup_level,
    devices.location,
    devices.device_type,
    count(DISTINCT device_id) AS device_count,
    count(*) AS reading_count,
    count(*) FILTER ($breach) AS anomaly_count,
    count(*) FILTER ($critical) AS critical_count,
    anomaly_count / nullif(reading_count, 0) AS anomaly_rate
FROM sensor_readings LEFT JOIN device_registry devices USING (device_id)
WHERE device_id IS NOT NULL
GROUP BY ROLLUP (devices.location, devices.device_type)
