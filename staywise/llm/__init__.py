"""Operators that turn raw web pages and documents into training data for language models.

Each module implements one DataFrame-to-DataFrame operator; ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
