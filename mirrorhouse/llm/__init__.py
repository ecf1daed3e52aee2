"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

The operators take DataFrames of documents with ``doc_id`` and ``text``; some also read ``lang`` and
``source``. Nothing else in the library depends on this package.
"""
