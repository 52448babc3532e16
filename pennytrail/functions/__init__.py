"""Column expressions and small DataFrame helpers that use only built-in Spark functions."""
