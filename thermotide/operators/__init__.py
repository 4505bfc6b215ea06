"""Transformations from DataFrames to DataFrames. They write nothing but scratch tables.

Those that adapt to skew or to a table's size run a few small jobs when they are called.
"""
