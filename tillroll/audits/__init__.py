"""Data quality checks on incoming data, and audits of dropped, modified or double-counted rows."""
