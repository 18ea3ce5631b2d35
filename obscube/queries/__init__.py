"""Predefined jobs for a plankton monitoring programme's sample sheet and six ocean products.

Each job takes a Spark session and the directory containing the programme's Parquet tables, and
returns a DataFrame. ``catalog`` describes the tables. Jobs that persist results write to a new
directory under ``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent
DuckDB reference queries, written for clarity rather than speed; the tests compare the two.
"""
