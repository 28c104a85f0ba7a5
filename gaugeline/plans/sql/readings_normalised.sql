SELECT
    reading_id, device_id, event_time,
    kept[1] AS temperature, kept[2] AS humidity, kept[3] AS pressure, kept[4] AS vibration,
    clamped IS DISTINCT FROM given AS was_clamped
FROM (
    SELECT
        *,
        list_transform(clamped, lambda x: CASE
            WHEN NOT isfinite(x) THEN x
            WHEN regexp_full_match(x::VARCHAR, '\d+\.\d[02468]5') THEN left(x::VARCHAR, -1)::DOUBLE
            ELSE x::VARCHAR::DECIMAL(38, 2)::VARCHAR::DOUBLE
        END) AS kept
    FROM (
        SELECT
            *,
            list_transform(given, lambda x, place: CASE
                WHEN isfinite(x) AND x < 0 THEN 0
                WHEN isfinite(x) AND place = 2 AND x > 100 THEN 100
                ELSE x
            END) AS clamped
        FROM (SELECT *, [temperature, humidity, pressure, vibration] AS given FROM sensor_readings)
    )
)
