"""Operators that turn crawled pages and documents into training data for language models.

All operators treat null text as an empty string and process text without truncation. Operators
that add columns overwrite input columns with the same names and preserve all others.
"""
