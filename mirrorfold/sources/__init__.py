"""Sources and sinks: input tables, CSV and Parquet files, warehouse layers."""
