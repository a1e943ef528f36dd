"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` of a folder.
"""
