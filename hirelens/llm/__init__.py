"""Operators that prepare text for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to a folder
of corpus tables, and nothing else in the library imports this subpackage.
"""
