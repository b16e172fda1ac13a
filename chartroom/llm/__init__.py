"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its operators take and return DataFrames;
:mod:`chartroom.llm.queries` applies them to the tables in an input directory.
"""
