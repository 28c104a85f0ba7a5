SELECT
    kafka_partition,
    lag(kafka_offset) OVER by_offset + 1 AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_count,
    lag(kafka_timestamp) OVER by_offset AS time_before,
    kafka_timestamp AS time_after
FROM broker_messages
WINDOW by_offset AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
