"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents, pages or benchmark
items. Nothing else in the library imports this package.
"""
