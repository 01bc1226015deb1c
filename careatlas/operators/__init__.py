"""Transformations that take DataFrames, or a ``Registry`` of DataFrames, and return DataFrames."""
