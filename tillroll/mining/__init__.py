"""Exact, multi-pass pattern mining on order lines."""
