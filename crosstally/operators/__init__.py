"""Transformations from DataFrames to DataFrames.

They know no paths and read no clock. Those that need several passes over an intermediate result
take a snapshot of it, and so start work when they are called.
"""
