"""Operators that turn a document collection into language-model training data.

Documents are rows of ``doc_id, text, lang, source`` plus any further columns.
Every operator is a function from DataFrames to a DataFrame; further columns
are neither read nor required, so their names cannot clash with its own.
"""
