(
    WITH texts AS (SELECT *, try(decode(payload)) AS body FROM mqtt_messages)
    SELECT *, coalesce($device_time, received_at) AS event_time FROM ($json_fields)
)
