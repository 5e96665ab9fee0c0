"""Sources and sinks: Parquet tables, raw API pages and headed CSV extracts."""
