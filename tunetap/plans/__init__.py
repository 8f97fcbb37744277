"""Whole jobs over a folder of tables.  Each report takes ``(spark, tables_dir)`` and returns a
DataFrame; table ``name`` is read from ``<tables_dir>/<name>.parquet``."""
