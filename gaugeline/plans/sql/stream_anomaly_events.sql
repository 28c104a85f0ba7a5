SELECT $anomaly_columns FROM $decoded_broker WHERE device_id IS NOT NULL AND $breach
