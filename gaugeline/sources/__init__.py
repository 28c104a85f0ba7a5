"""Data sources: Parquet tables, the Kafka topic, the raw archive and the serving database."""
