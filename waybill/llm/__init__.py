"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators expect ``doc_id`` and ``text`` columns, treat null text as
an empty string, and split words on ASCII whitespace.
"""
