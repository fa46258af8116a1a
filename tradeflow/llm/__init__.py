"""Operators that prepare text, pages and embeddings for training a language model.

Nothing else in the library depends on this package.
"""
