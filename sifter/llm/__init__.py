"""Operators for building language-model training data from document corpora.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of a folder.
"""
