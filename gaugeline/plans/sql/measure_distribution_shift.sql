WITH measured AS (
    SELECT
        device_type,
        kafka_timestamp > max(kafka_timestamp) OVER () - INTERVAL 24 HOURS AS recent,
        unnest(['temperature', 'humidity', 'pressure', 'vibration']) AS measure,
        unnest([temperature, humidity, pressure, vibration]) AS x
    FROM sensor_readings
    WHERE device_id IS NOT NULL
), gaps AS (
    SELECT
        *,
        sum(recent::INT) OVER up_to / nullif(sum(recent::INT) OVER series, 0)
            - sum(1 - recent::INT) OVER up_to / nullif(sum(1 - recent::INT) OVER series, 0) AS gap
    FROM measured
    WHERE isfinite(x)
    WINDOW series AS (PARTITION BY device_type, measure), up_to AS (series ORDER BY x)
)
SELECT
    device_type,
    measure,
    count(*) FILTER (NOT recent) AS earlier_count,
    count(*) FILTER (recent) AS recent_count,
    avg(x) FILTER (NOT recent) AS earlier_mean,
    avg(x) FILTER (recent) AS recent_mean,
    max(abs(gap)) AS distance
FROM gaps
GROUP BY device_type, measure
