"""Readers that turn the raw Parquet feeds into typed, ordered DataFrames."""
