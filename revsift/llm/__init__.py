"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  Modules hold the
operator and the query that runs it over the tables of a data folder.
"""
