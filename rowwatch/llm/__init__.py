"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  :mod:`rowwatch.llm.queries` runs them over the standard
tables (``documents``, ``pages``, ``labels``, ``benchmark``).
"""
