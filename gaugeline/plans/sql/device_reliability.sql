WITH instants AS (
    SELECT
        device_id,
        epoch_us(event_timestamp) AS instant,
        bool_or(severity = 'CRITICAL') AS critical,
        bool_and(abs(epoch_us(ingested_at) - epoch_us(event_timestamp)) > 86400000000) AS doubtful
    FROM anomaly_events
    GROUP BY ALL
), pauses AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY device_id ORDER BY instant) AS pause
    FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY device_id ORDER BY instant) AS episode
    FROM pauses
), episodes AS (
    SELECT
        device_id,
        bool_or(critical) AS critical,
        bool_and(doubtful) AS doubtful,
        max(instant) - min(instant) AS length,
        max(pause) FILTER (pause > 30000000) AS calm_before
    FROM numbered
    GROUP BY device_id, episode
)
SELECT
    device_id,
    count(*) AS episode_count,
    count(*) FILTER (critical) AS critical_episodes,
    avg(length) AS mean_length_us,
    max(length) AS max_length_us,
    avg(calm_before) AS mean_calm_us,
    count(*) FILTER (doubtful) AS doubtful_episodes
FROM episodes
GROUP BY device_id
