SELECT
    peaks.device_id,
    peaks.event_time,
    count(earlier.device_id) AS prior_count,
    count(*) FILTER ($breach) AS prior_anomalies,
    avg(temperature) FILTER (isfinite(temperature)) AS prior_avg_temperature,
    avg(vibration) FILTER (isfinite(vibration)) AS prior_avg_vibration
FROM (
    SELECT DISTINCT device_id, event_time
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND $critical
) peaks
LEFT JOIN sensor_readings earlier
    ON earlier.device_id = peaks.device_id
    AND earlier.event_time >= peaks.event_time - INTERVAL 60 SECONDS
    AND earlier.event_time < peaks.event_time
GROUP BY peaks.device_id, peaks.event_time
