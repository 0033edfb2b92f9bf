"""Operators for preparing language-model training text and vectors.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the corpus tables. Nothing else in the library imports this package.
"""
