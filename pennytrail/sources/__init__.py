"""I/O for input tables, ledger CSV files, model JSON, stores and scratch space."""
