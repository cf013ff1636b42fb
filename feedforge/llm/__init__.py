"""Operators that prepare text for training language models.

Each module holds one operator over ``documents(doc_id, text, source, ...)``
(or ``embeddings``) and the query that reports on it for whole tables.
"""
