"""Spending-pattern analytics over expense ledgers, built on PySpark DataFrames."""

__version__ = "0.1.0"
