SELECT *
FROM (
    SELECT * FROM metric_updates WHERE device_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (id, ingested_at) FROM aggregated_metrics
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id, window_start, window_end, window_duration
    ORDER BY
        batch_id DESC, reading_count DESC, avg_temperature DESC, max_temperature DESC,
        min_temperature DESC, avg_humidity DESC, avg_pressure DESC, avg_vibration DESC,
        max_vibration DESC
)
