"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages, conversations or
vectors, with its settings as arguments and its answer as a DataFrame. ``jobs`` applies
them to the tables of a warehouse folder.
"""
