"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library imports this package; its README describes each operator.
"""
