SELECT
    device_type,
    count(*) FILTER ($breach AND simulated_anomaly) AS true_positives,
    count(*) FILTER ($breach AND NOT simulated_anomaly) AS false_positives,
    count(*) FILTER (NOT $breach AND simulated_anomaly) AS false_negatives,
    count(*) FILTER (NOT $breach AND NOT simulated_anomaly) AS true_negatives,
    count(*) FILTER (simulated_anomaly IS NULL) AS unlabelled,
    true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM sensor_readings
WHERE device_id IS NOT NULL
GROUP BY device_type
