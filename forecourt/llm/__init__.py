"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in Forecourt
imports this package.
"""
