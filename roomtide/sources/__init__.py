"""Data sources and sinks: Parquet directories, the data lake, the Kafka broker and relational databases."""
