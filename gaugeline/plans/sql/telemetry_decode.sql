SELECT kafka_partition, kafka_offset, $record_columns FROM $decoded_broker
