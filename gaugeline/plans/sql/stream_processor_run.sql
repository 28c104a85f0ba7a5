WITH counted AS (SELECT * FROM $decoded_broker)
SELECT 'archive' AS output_name, count(*) AS row_count, count(*) AS reading_count FROM counted
UNION ALL
SELECT 'manifest', count(*), count(*) FROM counted
UNION ALL
SELECT 'quarantine', count(*), count(*) FROM counted WHERE device_id IS NULL
UNION ALL
SELECT 'anomalies', count(*), count(*) FROM counted WHERE device_id IS NOT NULL AND $breach
UNION ALL
SELECT 'metrics_30s', count(*), coalesce(sum(reading_count), 0)::BIGINT FROM ($half_minute_windows)
UNION ALL
SELECT 'metrics_1m', count(*), coalesce(sum(reading_count), 0)::BIGINT FROM ($minute_windows)
