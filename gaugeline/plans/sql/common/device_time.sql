CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[\d:.]+(Z|[+-][\d:]+)')
        THEN try_cast("timestamp" AS TIMESTAMPTZ)
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[\d:.]+')
        THEN try_cast("timestamp" || 'Z' AS TIMESTAMPTZ)
END
