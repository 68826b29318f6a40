"""Prepare text for training language models: extract, filter, deduplicate, sanitise and tokenize it.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Nothing else in the library imports this package.
"""
