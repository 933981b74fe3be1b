"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``jobs`` applies
them to the tables of a data folder. Nothing else in the library imports this subpackage.
"""
