WITH instants AS (
    SELECT device_id, event_time, max(temperature) AS temperature
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND isfinite(temperature)
    GROUP BY device_id, event_time
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY device_id, temperature ORDER BY event_time) AS run
    FROM instants
)
SELECT
    device_id,
    min(event_time) AS run_start,
    max(event_time) AS run_end,
    temperature,
    count(*) AS instant_count
FROM numbered
GROUP BY device_id, temperature, run
HAVING instant_count >= 10
