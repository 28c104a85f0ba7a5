SELECT
    device_id,
    time_bucket(INTERVAL 30 SECONDS, event_time) AS window_start,
    window_start + INTERVAL 30 SECONDS AS window_end,
    '30 seconds' AS window_duration,
    $statistics
FROM counted
WHERE device_id IS NOT NULL
GROUP BY device_id, window_start
