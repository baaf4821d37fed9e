"""Whole jobs over a folder of tables.

Each public job takes ``(spark, root, **params)``, where ``root`` is the folder
holding the tables as ``<name>.parquet``, and returns a DataFrame.  Jobs with a
SQL statement of the same result keep it beside the code as an upper-case
constant named ``<JOB>_SQL``; it is written for DuckDB over the same tables,
registered as views under their table names, and serves as an independent
check.
"""
