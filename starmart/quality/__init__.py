"""Data-quality checks, the report and release gate built on them, and data profiles."""
