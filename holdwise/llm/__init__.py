"""Preparing text for language-model training: filtering, deduplication, mixing, scoring and token output.

Each operator takes DataFrames and returns a DataFrame; functions taking
``(spark, data_dir)`` apply one to the ``documents`` (or ``embeddings``)
table of a folder.
"""
