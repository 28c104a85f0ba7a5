(
    SELECT * FROM aggregated_metrics
    WHERE length(device_id) <= 64 AND length(window_duration) <= 16
    QUALIFY row_number() OVER (
        PARTITION BY device_id, window_start, window_end, window_duration
        ORDER BY
            batch_id DESC, reading_count DESC, avg_temperature DESC, max_temperature DESC,
            min_temperature DESC, avg_humidity DESC, avg_pressure DESC, avg_vibration DESC,
            max_vibration DESC
    ) = 1
)
