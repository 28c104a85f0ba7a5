WITH RECURSIVE alarms AS (
    SELECT DISTINCT device_id, location, time_bucket(INTERVAL 30 SECONDS, event_timestamp) AS slot
    FROM anomaly_events JOIN device_registry USING (device_id)
), links AS (
    SELECT one.device_id, other.device_id AS other_id, location
    FROM alarms one JOIN alarms other USING (location, slot)
    WHERE one.device_id <> other.device_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reach (device_id, origin) AS (
    SELECT device_id, device_id FROM links GROUP BY device_id HAVING device_id < min(other_id)
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (device_id)
)
SELECT
    device_id, location, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT device_id, location, count(*) AS link_count FROM links GROUP BY ALL)
JOIN (SELECT device_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (device_id)
