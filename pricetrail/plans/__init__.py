"""End-to-end jobs, and named queries that take `(spark, data_dir)` and return a DataFrame.

A `.sql` file next to a query holds its DuckDB equivalent, and the tests compare their results.
"""
