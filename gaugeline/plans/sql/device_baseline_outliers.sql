WITH observations AS (
    SELECT
        device_id, reading_id, event_time, measure, observed,
        median(observed) OVER (PARTITION BY device_id, measure) AS baseline
    FROM sensor_readings UNPIVOT (observed FOR measure IN (temperature, vibration))
    WHERE device_id IS NOT NULL AND isfinite(observed)
    QUALIFY count(*) OVER (PARTITION BY device_id, measure) >= 30
)
SELECT
    *,
    median(abs(observed - baseline)) OVER (PARTITION BY device_id, measure) AS spread,
    0.6745 * (observed - baseline) / nullif(spread, 0) AS score
FROM observations
QUALIFY abs(score) > 3.5
