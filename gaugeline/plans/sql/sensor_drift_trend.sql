WITH normal AS (
    SELECT
        *,
        (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY device_id)) / 864e8
            AS days_from_last
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND isfinite(temperature) AND temperature <= 85
        AND abs(epoch_us(kafka_timestamp) - epoch_us(event_time)) <= 86400000000
)
SELECT
    device_id,
    count(*) AS reading_count,
    min(event_time) AS first_at,
    max(event_time) AS last_at,
    regr_slope(temperature, days_from_last) AS slope_per_day,
    regr_intercept(temperature, days_from_last) AS fitted_last
FROM normal
GROUP BY device_id
HAVING reading_count >= 30 AND min(days_from_last) <= -1
