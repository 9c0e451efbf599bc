"""Operators that prepare text corpora for language-model training.

Every module holds one operator (or a helper that several share) and works on a documents table
``doc_id, text, lang, source, n_chars``; extra columns are ignored or carried along.
"""
