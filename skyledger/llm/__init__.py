"""Operators that turn raw documents, web pages and embeddings into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to a directory of tables, and ``stages``
defines the steps of the corpus pipeline. Nothing else in the library depends on this package.
"""
