SELECT device_id, window_start, window_end, avg_temperature, max_vibration, reading_count
FROM aggregated_metrics
ORDER BY
    window_end DESC, device_id, window_start, window_duration,
    avg_temperature NULLS FIRST, max_vibration NULLS FIRST, reading_count
LIMIT 20
