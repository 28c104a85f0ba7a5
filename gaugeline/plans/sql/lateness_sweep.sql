WITH behind AS (
    SELECT
        device_id,
        max(epoch_us(event_time)) OVER (
            ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(date_trunc('minute', event_time)) - 60000000 AS overdue_us
    FROM sensor_readings
    WHERE device_id IS NOT NULL
), judged AS (
    SELECT *, unnest(range(0, 1801, 30))::INTEGER AS lateness_s FROM behind
)
SELECT
    lateness_s,
    count(*) FILTER (overdue_us >= lateness_s * 1e6) AS lost_count,
    lost_count / count(*) AS lost_share,
    count(DISTINCT device_id) FILTER (overdue_us >= lateness_s * 1e6) AS device_count
FROM judged
GROUP BY lateness_s
