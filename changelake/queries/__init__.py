"""Ready-made reports: each takes ``(spark, base_dir)``, reads the input
tables stored as ``<base_dir>/<name>.parquet`` and returns a DataFrame."""
