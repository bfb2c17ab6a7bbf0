"""Operators that prepare large text corpora for training language models.

Each module holds one operator as a function from DataFrames to DataFrames, and a thin
job that applies it to a folder of tables.  Operators read only the columns they are
told to, so extra columns with any names do no harm.
"""
