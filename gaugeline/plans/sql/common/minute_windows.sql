SELECT
    device_id,
    time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    '1 minute' AS window_duration,
    $statistics
FROM counted
WHERE device_id IS NOT NULL
GROUP BY device_id, window_start
