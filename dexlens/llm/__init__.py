"""Operators for preparing text corpora: cleaning, deduplication, scoring, tokenising and search.

Each module holds one operator that takes DataFrames and returns one.  The text work runs as numpy
over Arrow batches inside tasks; Spark partitions, shuffles and aggregates.
"""
