"""Operators that prepare a text corpus for training language models.

Each module contains one operator or a shared utility. ``jobs`` applies the operators to a
directory of exported tables. Nothing else in the library depends on this package.
"""
