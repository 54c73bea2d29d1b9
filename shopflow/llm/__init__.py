"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents, vectors or chat
events; :mod:`shopflow.llm.jobs` applies them to the tables of a data folder.
Nothing outside this package imports it.
"""
