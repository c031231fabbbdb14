"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with a bigint ``doc_id`` and a string ``text``; ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
