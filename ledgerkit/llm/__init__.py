"""Corpus operators for preparing language-model training data.

Each module holds one operator on documents, pages or vectors; ``queries``
applies them to stored tables.
"""
