SELECT
    device_id, reading_id, kafka_partition, kafka_offset, kafka_timestamp, topic, received_at,
    epoch_us(received_at) - epoch_us(kafka_timestamp) AS delay_us
FROM $decoded_broker JOIN $decoded_mqtt USING (device_id, reading_id)
WHERE abs(delay_us) <= 120000000
