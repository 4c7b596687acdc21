"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
thin query function over a folder of Parquet tables.  Nothing else in the
library imports this package.
"""
