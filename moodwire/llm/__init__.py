"""Prepare language model training data from a text corpus.

Operators take and return DataFrames; `queries` applies each to a dataset folder. They read only
their documented columns and ignore all others, regardless of name. Nothing else in the library
depends on this package.
"""
