"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Other columns are never read, regardless of name:
operators that report on documents drop them, and operators that return documents pass them through.
Empty input produces empty output. Nothing else in the library depends on this package.
"""
