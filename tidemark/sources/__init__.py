"""Sources and sinks: the source table, the CSV landing zone, Parquet tables."""
