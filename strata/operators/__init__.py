"""Warehouse operators: each maps DataFrames to a DataFrame of native expressions."""
