"""Table sources and sinks: Parquet directories, the table store and JDBC databases."""
