SELECT $anomaly_columns, 0::BIGINT AS batch_id
FROM $decoded_broker
WHERE device_id IS NOT NULL AND $breach
ORDER BY event_time DESC, kafka_partition, kafka_offset
LIMIT 20
