SELECT
    device_id,
    len(lags) AS reading_count,
    lags[1] AS min_lag_us,
    lags[(len(lags) + 1) // 2] AS median_lag_us,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_us,
    lags[-1] AS max_lag_us,
    ahead_count
FROM (
    SELECT
        device_id,
        list_sort(list(epoch_us(kafka_timestamp) - epoch_us(event_time))) AS lags,
        count(*) FILTER (kafka_timestamp < event_time) AS ahead_count
    FROM sensor_readings
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
