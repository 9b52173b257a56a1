"""Operators that prepare a text corpus for training language models.

Each operator is a module of DataFrame transformations; ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
