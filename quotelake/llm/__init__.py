"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and, where the corpus tables
are enough to run it, the query that applies it to a whole table folder.
"""
