WITH members AS (
    SELECT kafka_timestamp, member.key AS field_name, member.type AS kind
    FROM $decoded_broker, json_each(doc) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY kafka_partition, kafka_offset, member.key)
)
SELECT
    field_name,
    CASE WHEN kind IN $number_types THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS json_type,
    field_name IN (
        'device_id', 'device_type', 'location', 'timestamp', 'temperature', 'humidity', 'pressure',
        'vibration', 'simulated_anomaly', 'reading_id'
    ) AS declared,
    count(*) AS message_count,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM members
GROUP BY ALL
