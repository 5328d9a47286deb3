"""Sources and sinks: Parquet tables, basket text shards, CSV exports."""
