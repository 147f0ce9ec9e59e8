"""Operators that turn raw text, web pages and embeddings into training data for language models.

See ``README.md`` in this directory for details. ``queries`` applies each operator to a directory
of tables. Nothing else in the library depends on this package.
"""
