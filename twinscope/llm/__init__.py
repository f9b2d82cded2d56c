"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to a folder of Parquet tables (``documents``, ``pages``, ``benchmark``).
Nothing else in the library imports this subpackage.
"""
