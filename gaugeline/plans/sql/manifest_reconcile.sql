WITH listed AS (
    SELECT
        s3_bucket, s3_key, count(*) AS entries,
        first(record_count ORDER BY written_at DESC, id DESC) AS recorded_count
    FROM raw_batch_manifest
    GROUP BY s3_bucket, s3_key
), held AS (
    SELECT s3_bucket, s3_key, count(doc) AS archived_count
    FROM archive_lines LEFT JOIN $archive_records USING (s3_bucket, s3_key, line_no)
    GROUP BY s3_bucket, s3_key
)
SELECT
    s3_bucket, s3_key, coalesce(entries, 0) AS entry_count, recorded_count, archived_count,
    CASE
        WHEN archived_count IS NULL THEN 'missing_object'
        WHEN entries IS NULL THEN 'missing_entry'
        WHEN archived_count <> recorded_count THEN 'count_mismatch'
        WHEN entries > 1 THEN 'repeated_entry'
        ELSE 'ok'
    END AS status
FROM listed FULL JOIN held USING (s3_bucket, s3_key)
WHERE starts_with(s3_key, 'raw/')
