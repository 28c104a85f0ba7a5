WITH keys AS (
    SELECT 'archive' AS store_name, s3_key FROM archive_lines
    UNION ALL
    SELECT 'manifest', s3_key FROM raw_batch_manifest
), timed AS (
    SELECT 'anomalies' AS store_name, event_timestamp AS time, 14 AS kept_days FROM anomaly_events
    UNION ALL
    SELECT 'metrics', window_end, 5 FROM aggregated_metrics
    UNION ALL
    SELECT
        store_name,
        timezone('UTC', try_strptime(s3_key[:38], 'raw/year=%Y/month=%m/day=%d/hour=%H/'))
            + INTERVAL 1 HOUR,
        3
    FROM keys
), judged AS (
    SELECT
        *,
        coalesce(time < TIMESTAMPTZ '2024-12-26 06:00:00Z' - to_days(kept_days), false) AS expired
    FROM timed
)
SELECT
    store_name,
    count(*) FILTER (NOT expired) AS kept_count,
    count(*) FILTER (expired) AS expired_count,
    min(time) FILTER (NOT expired) AS oldest_kept
FROM unnest(['anomalies', 'metrics', 'archive', 'manifest']) AS stores(store_name)
LEFT JOIN judged USING (store_name)
GROUP BY store_name
