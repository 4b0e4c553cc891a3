"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; `queries` applies them with production
parameters to the tables of a data folder. Nothing else in the library depends on this
subpackage.
"""
