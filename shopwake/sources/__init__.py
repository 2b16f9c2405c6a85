"""Change data sources: Parquet directories, Kafka topics and database tables."""
