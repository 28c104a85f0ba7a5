SELECT
    device_type,
    measure,
    count(*) AS row_count,
    count(*) FILTER (observed IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(observed)) AS non_finite_count,
    count(*) FILTER (isfinite(observed) AND observed < 0) AS below_count,
    count(*) FILTER (isfinite(observed) AND measure = 'humidity' AND observed > 100) AS above_count,
    row_count - null_count - non_finite_count - below_count - above_count AS valid_count
FROM sensor_readings
UNPIVOT INCLUDE NULLS (observed FOR measure IN (temperature, humidity, pressure, vibration))
GROUP BY device_type, measure
