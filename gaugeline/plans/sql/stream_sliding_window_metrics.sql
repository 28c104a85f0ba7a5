SELECT
    device_id,
    time_bucket(INTERVAL 30 SECONDS, event_time) - to_seconds(back) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    '1 minute' AS window_duration,
    $statistics
FROM (SELECT *, unnest([0, 30]) AS back FROM sensor_readings)
WHERE device_id IS NOT NULL
GROUP BY device_id, window_start
