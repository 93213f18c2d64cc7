"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function plus a thin
job that applies it to the corpus tables (``documents``, ``pages``,
``embeddings``). Nothing else in the library imports this package.
"""
