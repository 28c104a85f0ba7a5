WITH counted AS (SELECT * FROM $decoded_broker)
$minute_windows
