"""Utilities that keep work distributed across the cluster even when the data is heavily skewed."""
