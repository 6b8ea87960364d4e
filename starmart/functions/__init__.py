"""Scalar expressions: type conversion, JSON decoding, calendar arithmetic and scoring rules."""
