"""Transformations used to build jobs. They take and return DataFrames or `Ledgers`."""
