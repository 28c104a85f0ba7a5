WITH labelled AS (
    SELECT
        device_type,
        simulated_anomaly AS fault,
        greatest(ceil(temperature), 50) AS temperature,
        greatest(ceil(vibration), 50) AS vibration,
        count(*) AS readings
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND device_type IS NOT NULL AND simulated_anomaly IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, temperature > temp_threshold OR vibration > vibration_threshold AS flagged
    FROM (
        SELECT *, unnest(range(50, 151))::INT AS vibration_threshold
        FROM (SELECT *, unnest(range(50, 121))::INT AS temp_threshold FROM labelled)
    )
), scored AS (
    SELECT
        device_type, temp_threshold, vibration_threshold,
        sum(readings * (flagged AND fault)::INT)::BIGINT AS true_positives,
        sum(readings * (flagged AND NOT fault)::INT)::BIGINT AS false_positives,
        sum(readings * (NOT flagged AND fault)::INT)::BIGINT AS false_negatives
    FROM judged
    GROUP BY device_type, temp_threshold, vibration_threshold
    HAVING bool_or(fault)
)
SELECT *, 2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1
FROM scored
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_type ORDER BY f1 DESC, temp_threshold DESC, vibration_threshold DESC
)
