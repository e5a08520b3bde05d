"""Batch jobs. Each takes DataFrames and an output folder, writes its tables there, and returns its
main table read back from storage."""
