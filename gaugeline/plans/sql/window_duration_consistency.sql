SELECT
    device_id,
    time_bucket(INTERVAL 1 MINUTE, window_start) AS minute_start,
    (sum(reading_count) FILTER (window_duration = '1 minute'))::BIGINT AS minute_readings,
    (sum(reading_count) FILTER (window_duration = '30 seconds'))::BIGINT AS half_readings,
    count(*) FILTER (window_duration = '30 seconds') AS half_windows,
    CASE
        WHEN minute_readings IS NULL THEN 'minute_missing'
        WHEN half_readings IS NULL THEN 'halves_missing'
        ELSE 'count_differs'
    END AS problem
FROM aggregated_metrics
GROUP BY device_id, minute_start
HAVING minute_readings IS DISTINCT FROM half_readings
