WITH judged AS (
    SELECT
        kafka_timestamp,
        greatest(max(epoch_us(event_time)) OVER earlier - epoch_us(event_time), 0) AS lateness
    FROM sensor_readings
    WHERE device_id IS NOT NULL
    WINDOW earlier AS (
        ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS arrival_hour,
    count(*) AS reading_count,
    count(*) FILTER (lateness > 0) AS out_of_order_count,
    count(*) FILTER (lateness > 120000000) AS late_count,
    max(lateness) AS max_lateness_us
FROM judged
GROUP BY arrival_hour
