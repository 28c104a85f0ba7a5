device_id, device_type, location, "timestamp", temperature, humidity, pressure, vibration,
simulated_anomaly, reading_id, kafka_timestamp, event_time
