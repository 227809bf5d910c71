"""Sources and sinks: input tables, raw JSON lines, object listings, Parquet
outputs and catalog registration."""
