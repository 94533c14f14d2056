"""End-to-end jobs over a folder of raw tables. Each public job takes
``(spark, source_dir, **parameters)`` and returns a DataFrame."""
