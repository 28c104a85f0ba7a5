WITH points AS (
    SELECT
        device_id,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start,
        count(*) AS reading_count,
        avg(temperature) AS avg_temperature
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND isfinite(temperature)
    GROUP BY device_id, minute_start
), gaps AS (
    SELECT
        *,
        (epoch_us(lead(minute_start) OVER by_time) - epoch_us(minute_start)) // 60000000 AS steps,
        lead(avg_temperature) OVER by_time - avg_temperature AS rise
    FROM points
    WINDOW by_time AS (PARTITION BY device_id ORDER BY minute_start)
    QUALIFY steps BETWEEN 2 AND 11
)
SELECT *, false AS interpolated FROM points
UNION ALL
SELECT device_id, minute_start + to_minutes(step), 0, avg_temperature + rise * step / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)
