"""Operators that prepare text and embeddings for training language models.

Every operator takes a DataFrame, names its id and text columns as arguments
and returns a DataFrame that holds the id and the operator's own columns only,
so other columns of the input can carry any name. ``queries`` applies each
operator to whole tables.
"""
