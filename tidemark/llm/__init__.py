"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to the
``documents``, ``conversations`` and ``embeddings`` tables of a folder.
"""
