"""Readers and writers for formats that Spark does not support natively.

Each helper converts a single column value and raises ``ValueError`` for malformed input.
"""
