"""Preparing text for language-model training: language, duplicates, tokens, packing and search.

Every operator takes DataFrames and returns one; only ``jobs`` knows table
names.  Nothing else in the library imports this subpackage.
"""
