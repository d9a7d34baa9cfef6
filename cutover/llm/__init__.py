"""Operators that prepare web text as training data for language models.

Each module holds one operator on DataFrames and, below it, the job that runs
it over a folder of input tables.
"""
