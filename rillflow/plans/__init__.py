"""End-to-end batch jobs. Each job has a DataFrame-level function and an entry taking
``(spark, tables_dir)`` that reads the named tables from ``tables_dir``."""
