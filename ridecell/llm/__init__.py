"""Operators that prepare text corpora for language-model training.

Each module holds one operator (a function on DataFrames with its own options)
and one thin query over a folder of tables.  Nothing outside this package
depends on it.
"""
