"""Parquet tables that support safe updates, and scratch storage shared across the cluster."""
