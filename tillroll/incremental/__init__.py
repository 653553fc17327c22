"""Incremental jobs that process only new data and produce the same result as a full refresh."""
