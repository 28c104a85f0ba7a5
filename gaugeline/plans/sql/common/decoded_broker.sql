(
    WITH texts AS (SELECT *, try(decode(payload)) AS body FROM broker_messages)
    SELECT *, coalesce($device_time, kafka_timestamp) AS event_time FROM ($json_fields)
)
