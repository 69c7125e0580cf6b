"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; ``jobs``
applies them to a folder of tables.
"""
