(coalesce(temperature > 85, false) OR coalesce(vibration > 90, false))
