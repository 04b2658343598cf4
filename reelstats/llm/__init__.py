"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface on DataFrames, and a
function of ``(spark, data_dir)`` that applies it to the corpus tables in a
folder (``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings``).
"""
