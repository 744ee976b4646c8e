"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame. Nothing else in
``wattsight`` imports this package.
"""
