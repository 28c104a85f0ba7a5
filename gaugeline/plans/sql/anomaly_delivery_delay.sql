WITH firsts AS (
    SELECT * EXCLUDE (id, batch_id, ingested_at), min(ingested_at) AS first_stored
    FROM anomaly_events
    GROUP BY ALL
), delays AS (
    SELECT
        timezone('UTC', first_stored)::DATE AS ingest_date,
        epoch_us(first_stored) - epoch_us(event_timestamp) AS taken,
        CASE WHEN taken BETWEEN 0 AND 365 * 86400000000 THEN taken END AS delay
    FROM firsts
)
SELECT
    ingest_date,
    count(*) AS anomaly_count,
    list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_delay_us,
    list(delay ORDER BY delay)[(95 * count(delay) + 99) // 100] AS p95_delay_us,
    max(delay) AS max_delay_us,
    count(*) FILTER (delay > 30000000) AS slow_count,
    count(*) - count(delay) AS wrong_clock_count
FROM delays
GROUP BY ingest_date
