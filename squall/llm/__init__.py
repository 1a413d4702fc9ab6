"""Operators that turn a raw text corpus into language-model training data.

Every operator takes a DataFrame of documents (or pages, or vectors), reads only the
columns it names and returns a DataFrame. ``jobs`` applies them to a folder of tables.
"""
