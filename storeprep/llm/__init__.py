"""Preparing text corpora for training language models.

One module per operator, each a set of functions from DataFrames to DataFrames; ``jobs`` applies
them to the tables ``documents``, ``labels`` and ``conversations`` of a folder.
"""
