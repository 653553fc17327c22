"""Retail sales jobs for Spark: load and clean order feeds, match returns, publish totals."""

__version__ = "0.1.0"
