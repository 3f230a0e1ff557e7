"""Job and report entry points, each taking a SparkSession and a directory of exported tables.

Jobs that write tables use a temporary warehouse and read their results back from it.
Each module has a companion ``_sql`` module with the DuckDB reference queries that the tests
compare its results against.
"""
