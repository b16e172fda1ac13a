"""Readers and writers for tables, folders of files, and documents embedded in columns."""
