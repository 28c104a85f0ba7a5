SELECT
    * EXCLUDE (body, candidate),
    doc ->> 'device_id' AS device_id,
    doc ->> 'device_type' AS device_type,
    doc ->> 'location' AS location,
    doc ->> 'timestamp' AS "timestamp",
    CASE WHEN json_type(doc, 'temperature') IN $number_types OR (doc ->> 'temperature') IN $non_finite
        THEN CAST(doc ->> 'temperature' AS DOUBLE) END AS temperature,
    CASE WHEN json_type(doc, 'humidity') IN $number_types OR (doc ->> 'humidity') IN $non_finite
        THEN CAST(doc ->> 'humidity' AS DOUBLE) END AS humidity,
    CASE WHEN json_type(doc, 'pressure') IN $number_types OR (doc ->> 'pressure') IN $non_finite
        THEN CAST(doc ->> 'pressure' AS DOUBLE) END AS pressure,
    CASE WHEN json_type(doc, 'vibration') IN $number_types OR (doc ->> 'vibration') IN $non_finite
        THEN CAST(doc ->> 'vibration' AS DOUBLE) END AS vibration,
    CASE WHEN json_type(doc, 'simulated_anomaly') = 'BOOLEAN'
        THEN (doc ->> 'simulated_anomaly') = 'true' END AS simulated_anomaly,
    doc ->> 'reading_id' AS reading_id
FROM (
    SELECT
        *,
        regexp_extract(
            body,
            '^\s*\{(?:$flat|\{(?:$flat|\{(?:$flat|\{(?:$flat)*\})*\})*\})*\}'
        ) AS candidate,
        CASE WHEN json_valid(candidate) THEN CAST(candidate AS JSON) END AS doc
    FROM texts
)
