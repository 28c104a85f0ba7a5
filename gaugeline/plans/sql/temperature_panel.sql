SELECT device_id, window_start, window_end, avg_temperature
FROM aggregated_metrics
WHERE window_duration = '1 minute'
ORDER BY window_start, device_id
