WITH starts AS (
    SELECT kafka_partition, min(kafka_offset) AS first_offset
    FROM broker_messages
    WHERE kafka_timestamp >= (SELECT max(kafka_timestamp) FROM broker_messages) - INTERVAL 12 HOURS
    GROUP BY kafka_partition
)
SELECT
    kafka_partition,
    first_offset,
    max(kafka_offset) AS last_offset,
    count(*) AS message_count,
    count(*) FILTER (device_id IS NOT NULL AND $breach) AS anomaly_count
FROM $decoded_broker JOIN starts USING (kafka_partition)
WHERE kafka_offset >= first_offset
GROUP BY kafka_partition, first_offset
