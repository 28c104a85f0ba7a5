WITH counted AS (SELECT * FROM sensor_readings)
$half_minute_windows
UNION ALL
$minute_windows
