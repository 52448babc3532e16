"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist results also take `output_dir`. If it is omitted, they write to a temporary
directory that is removed on process exit. Each module's companion `*_sql` module defines the same
results in DuckDB SQL, as an independent reference implementation for the tests.
"""
