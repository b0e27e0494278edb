"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames: it scores, scans, compares, mixes
or encodes whole documents, and spreads the work over the cluster by documents,
hashes or blocks.  ``queries`` applies each of them to the landed tables.
"""
