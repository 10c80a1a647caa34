"""The jobs as functions from DataFrames to DataFrames, with SQL statements of their results."""
