SELECT message_key, count(*) AS message_estimate, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM broker_messages
WHERE message_key IS NOT NULL
GROUP BY message_key
QUALIFY message_estimate * 1000 >= total_messages
