SELECT
    *,
    (sum(message_count) OVER (ORDER BY minute_start))::BIGINT AS running_messages,
    (sum(fault_count) OVER (ORDER BY minute_start))::BIGINT AS running_faults
FROM (
    SELECT
        time_bucket(INTERVAL 1 MINUTE, kafka_timestamp) AS minute_start,
        count(*) AS message_count,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        count(*) FILTER (device_id IS NULL) AS unusable_count,
        count(*) FILTER (simulated_anomaly) AS fault_count
    FROM $decoded_broker
    GROUP BY minute_start
)
