"""The published tables, as functions from DataFrames to DataFrames."""
