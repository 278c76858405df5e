"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the thin ``*_query`` function that applies it to a whole
table and returns digest columns. Work tables that cut lineage are written
below the session's shared checkpoint folder.
"""
