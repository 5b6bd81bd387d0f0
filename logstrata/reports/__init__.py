"""Read-only reports.

Each report provides a DataFrame transformation and a ``(spark, data_dir)`` entry point that reads
its inputs from a folder of Parquet tables. Reports with exact results also define a ``*_SQL``
constant, a simple DuckDB reference query that the tests compare the output against.
"""
