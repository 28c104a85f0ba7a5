length(device_id) <= 64 AND length(device_type) <= 64 AND coalesce(length(location), 0) <= 128
