"""Readers for the input sources: stored tables, CSV files and XLSX workbooks."""
