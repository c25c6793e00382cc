"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and whatever else the table carries); ``jobs`` applies them to stored tables.
Nothing else in the library depends on this package.
"""
