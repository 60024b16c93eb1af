"""Analyses of the flight history, each a function from DataFrames to a DataFrame."""
