WITH senders AS (
    SELECT kafka_partition, message_key, count(*) AS sent FROM broker_messages GROUP BY ALL
)
SELECT
    kafka_partition,
    sum(sent)::BIGINT AS message_count,
    count(message_key) AS key_count,
    first(message_key ORDER BY sent DESC, message_key) FILTER (message_key IS NOT NULL)
        AS busiest_key,
    max(sent) FILTER (message_key IS NOT NULL) / sum(sent) AS busiest_key_share,
    sum(sent) / avg(sum(sent)) OVER () AS relative_load
FROM senders
GROUP BY kafka_partition
