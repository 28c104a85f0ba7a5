WITH quarantined AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, message_key, try(decode(payload)) AS whole
    FROM $decoded_broker
    WHERE device_id IS NULL
), listed AS (
    SELECT *, if(try(json_type(whole)) = 'ARRAY', try(json_extract(whole, '$[*]'))::TEXT[], [whole]) AS items
    FROM quarantined
), texts AS (
    SELECT *, unnest(items) AS body, generate_subscripts(items, 1)::INTEGER AS item_no FROM listed
)
SELECT
    kafka_partition, kafka_offset, item_no,
    if(device_id IS NULL, 'message_key', 'payload') AS id_source,
    coalesce(device_id, message_key) AS device_id,
    device_type, location, temperature, humidity, pressure, vibration, simulated_anomaly, reading_id,
    kafka_timestamp,
    coalesce($device_time, kafka_timestamp) AS event_time
FROM ($json_fields) AS item
WHERE (item.device_id IS NOT NULL OR message_key <> '')
    AND coalesce(temperature, humidity, pressure, vibration) IS NOT NULL
