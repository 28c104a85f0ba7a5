avg(temperature) AS avg_temperature,
max(temperature) AS max_temperature,
min(temperature) AS min_temperature,
avg(humidity) AS avg_humidity,
avg(pressure) AS avg_pressure,
avg(vibration) AS avg_vibration,
max(vibration) AS max_vibration,
count(*) AS reading_count
