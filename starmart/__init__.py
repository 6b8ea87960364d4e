"""A basketball star-schema warehouse on Spark: feed readers, loads, quality checks and analytics."""

__version__ = "0.1.0"
