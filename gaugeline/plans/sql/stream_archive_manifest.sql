SELECT
    $arrival_folder AS folder,
    'json' AS file_format,
    count(*) AS record_count,
    1::BIGINT AS entry_count
FROM broker_messages
GROUP BY folder
