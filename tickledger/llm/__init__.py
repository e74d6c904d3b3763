"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames with a text column; ``queries`` holds
the runnable jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""
