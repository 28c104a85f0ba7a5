SELECT DISTINCT $record_columns, timezone('UTC', kafka_timestamp)::DATE AS arrival_date
FROM $archive_records
