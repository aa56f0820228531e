"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Either column
may contain nulls or duplicates; each operator documents how it handles them. Nothing else in the
library depends on this package.
"""
