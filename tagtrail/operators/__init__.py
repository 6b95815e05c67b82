"""Transformations from DataFrames to DataFrames. They take time as an argument and know nothing of stored tables.

Most are lazy. Some run a job as soon as they are called, to sample hot keys or to checkpoint a result that they reuse.
"""
