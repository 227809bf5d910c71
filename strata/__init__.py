"""strata: a PySpark library that turns raw listening logs and sensor readings
into a star-schema warehouse, a zoned sensor lakehouse, and the reports and
quality checks built on top of them.

Every transform is a plain ``DataFrame -> DataFrame`` function; reading and
writing happen at the edges (``strata.sources``), and ``strata.jobs`` holds the
ready-to-run jobs that take a Spark session and a folder of input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
