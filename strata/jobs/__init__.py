"""Ready-to-run jobs. Each takes a Spark session and the folder holding the
input tables (one ``<name>.parquet`` per table) and returns a DataFrame."""
