WITH pairs AS (
    SELECT temp_threshold, unnest(range(60, 111, 5))::INT AS vibration_threshold
    FROM (SELECT unnest(range(60, 101, 5))::INT AS temp_threshold)
), judged AS (
    SELECT
        *,
        coalesce(temperature > temp_threshold, false) AS hot,
        coalesce(vibration > vibration_threshold, false) AS shaken
    FROM pairs LEFT JOIN sensor_readings ON device_id IS NOT NULL
)
SELECT
    temp_threshold,
    vibration_threshold,
    count(*) FILTER (hot OR shaken) AS anomaly_count,
    count(*) FILTER (hot AND shaken) AS critical_count,
    count(DISTINCT device_id) FILTER (hot OR shaken) AS device_count,
    count(*) FILTER ((hot OR shaken) AND NOT simulated_anomaly) AS false_alarms,
    count(*) FILTER (NOT (hot OR shaken) AND simulated_anomaly) AS missed_faults
FROM judged
GROUP BY temp_threshold, vibration_threshold
