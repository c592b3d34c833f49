"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of
tables and ``corpus_pipeline`` (beside the library) chains five of them.  Nothing else
in the library imports this package.
"""
