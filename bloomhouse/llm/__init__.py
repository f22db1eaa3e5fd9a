"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator with its own general interface; `jobs` applies them to
the tables of a folder.  Every operator reads whole texts and keeps every row.
"""
