"""Operators for preparing language-model training text at scale.

Each module holds one operator over DataFrames of documents or pages; ``jobs`` applies them to a
folder of tables. Documents are rows of ``doc_id`` and ``text``; other columns are ignored.
"""
