"""Operators that transform crawled documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also require ``source``.
Operators that add columns overwrite input columns of the same name and preserve all others.
No other column names are reserved.
"""
