"""The jobs' logic as composable ``DataFrame -> DataFrame`` functions:
warehouse (star schema), reports, lakehouse zones and data-quality checks."""
