WITH lagged AS (
    SELECT *, epoch_us(kafka_timestamp) - epoch_us(event_time) AS lag
    FROM sensor_readings
    WHERE device_id IS NOT NULL
), offsets AS (
    SELECT device_id, list(lag ORDER BY lag)[(count(*) + 9) // 10] AS low
    FROM lagged
    WHERE lag <> 0
    GROUP BY device_id
    HAVING count(*) >= 30 AND abs(low) > 10000000
)
SELECT
    reading_id, device_id, event_time, kafka_timestamp, temperature, humidity, pressure, vibration,
    coalesce(low, 0) AS offset_us,
    CASE
        WHEN lag = 0 OR offset_us > lag OR lag - offset_us > 365 * 86400000000 THEN kafka_timestamp
        ELSE event_time + to_microseconds(offset_us)
    END AS corrected_time
FROM lagged LEFT JOIN offsets USING (device_id)
