"""Sources and sinks: Parquet tables, delivered CSV lines and JSON array files."""
