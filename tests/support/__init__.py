"""Synthetic data builders and pure Python reference implementations for the tests."""
