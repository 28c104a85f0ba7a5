SELECT
    device_id,
    time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
    count(*) AS window_count,
    sum(reading_count)::BIGINT AS reading_count,
    weighted_avg(avg_temperature, weight) AS avg_temperature,
    max(max_temperature) AS max_temperature,
    min(min_temperature) AS min_temperature,
    weighted_avg(avg_humidity, weight) AS avg_humidity,
    weighted_avg(avg_pressure, weight) AS avg_pressure,
    weighted_avg(avg_vibration, weight) AS avg_vibration,
    max(max_vibration) AS max_vibration
FROM (SELECT *, if(reading_count > 0, reading_count, NULL) AS weight FROM aggregated_metrics)
WHERE window_duration = '1 minute'
GROUP BY device_id, hour_start
