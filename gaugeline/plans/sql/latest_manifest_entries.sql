SELECT batch_id, s3_bucket, s3_key, record_count, written_at
FROM raw_batch_manifest
ORDER BY written_at DESC, id
LIMIT 20
