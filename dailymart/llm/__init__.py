"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `jobs` applies the
operators to the tables of a folder. Nothing outside this subpackage imports it.
"""
