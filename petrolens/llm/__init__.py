"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the query that
applies it to the tables of a data folder.  Nothing outside this subpackage
depends on it.
"""
