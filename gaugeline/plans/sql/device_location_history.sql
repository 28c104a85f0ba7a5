WITH instants AS (
    SELECT device_id, event_time, max(location) AS location
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND location IS NOT NULL
    GROUP BY device_id, event_time
), moves AS (
    SELECT *
    FROM instants
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY device_id ORDER BY event_time)
)
SELECT
    device_id,
    row_number() OVER by_time AS stay_no,
    location,
    event_time AS valid_from,
    lead(event_time) OVER by_time AS valid_to
FROM moves
WINDOW by_time AS (PARTITION BY device_id ORDER BY event_time)
