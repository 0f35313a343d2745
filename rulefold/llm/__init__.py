"""Operators that prepare a text corpus for training language models.

Nothing outside this package imports it. Every operator takes and returns
DataFrames; ``jobs`` applies them to the ``documents`` and ``embeddings`` tables
of a folder.
"""
