SELECT
    location,
    window_start,
    count(DISTINCT device_id) AS device_count,
    sum(reading_count)::BIGINT AS reading_count,
    weighted_avg(avg_temperature, if(reading_count > 0, reading_count, NULL)) AS avg_temperature,
    max(max_temperature) AS max_temperature,
    max(max_vibration) AS max_vibration
FROM aggregated_metrics LEFT JOIN device_registry USING (device_id)
WHERE window_duration = '1 minute'
GROUP BY location, window_start
