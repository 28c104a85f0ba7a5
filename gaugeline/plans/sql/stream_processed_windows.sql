WITH counted AS (SELECT * FROM $decoded_broker WHERE device_id IS NOT NULL)
SELECT *
FROM ($half_minute_windows UNION ALL $minute_windows)
WHERE window_end <= (SELECT max(event_time) FROM counted) - INTERVAL 2 MINUTES
