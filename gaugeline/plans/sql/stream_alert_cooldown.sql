WITH RECURSIVE instants AS (
    SELECT device_id, event_time AS alert_at, bool_or($critical) AS critical
    FROM sensor_readings
    WHERE device_id IS NOT NULL AND $breach
    GROUP BY device_id, event_time
), raised (device_id, alert_at) AS (
    SELECT device_id, min(alert_at) FROM instants GROUP BY device_id
    UNION ALL
    SELECT device_id, min(instants.alert_at)
    FROM raised JOIN instants USING (device_id)
    WHERE epoch_us(instants.alert_at) >= epoch_us(raised.alert_at) + 300000000
    GROUP BY device_id
)
SELECT device_id, alert_at, CASE WHEN critical THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM raised JOIN instants USING (device_id, alert_at)
