"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames and a
``run_*`` function that applies it to the named tables of a folder.
"""
