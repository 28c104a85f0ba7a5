WITH instants AS (
    SELECT device_id, event_time, max(temperature) AS temperature, max(vibration) AS vibration
    FROM sensor_readings
    WHERE device_id IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS until
    FROM instants
    QUALIFY until <= event_time + INTERVAL 2 MINUTES
), parts AS (
    SELECT
        *,
        greatest(event_time, date_trunc('day', until)) AS cut,
        unnest([event_time::DATE, until::DATE]) AS report_date,
        unnest([epoch_us(cut) - epoch_us(event_time), epoch_us(until) - epoch_us(cut)]) AS held
    FROM spans
)
SELECT
    device_id,
    report_date,
    sum(held)::BIGINT AS observed_us,
    sum(if(temperature > 85, held, 0))::BIGINT AS hot_us,
    sum(if(vibration > 90, held, 0))::BIGINT AS shaking_us,
    sum(if($breach, held, 0))::BIGINT AS breach_us,
    sum(temperature * held) FILTER (isfinite(temperature))
        / sum(held) FILTER (isfinite(temperature)) AS avg_temperature,
    sum(vibration * held) FILTER (isfinite(vibration))
        / sum(held) FILTER (isfinite(vibration)) AS avg_vibration
FROM parts
WHERE held > 0
GROUP BY device_id, report_date
