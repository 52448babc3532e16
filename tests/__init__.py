"""Tests for the library. `TEST_DATA_DIR` points to the folder containing the sample tables."""
