SELECT
    kafka_partition, kafka_offset, kafka_timestamp, payload,
    CASE
        WHEN payload IS NULL OR regexp_full_match(try(decode(payload)), '[ \t\r\n]*')
            THEN 'empty_payload'
        WHEN doc IS NULL THEN 'malformed_json'
        ELSE 'missing_device_id'
    END AS reason
FROM $decoded_broker
WHERE device_id IS NULL
