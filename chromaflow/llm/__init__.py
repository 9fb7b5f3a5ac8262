"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames of documents, pages, conversations or vectors, with its own
parameters; ``queries`` applies them to the tables of a folder.  Nothing else in the library depends on
this subpackage.
"""
