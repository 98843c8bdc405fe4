"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents; ``queries`` applies
them to the ``documents`` table of a table store.
"""
