"""Operators that turn crawled pages and documents into training data for language models.

``jobs`` runs each operator on a data directory. Nothing else in the library depends on this package.
"""
