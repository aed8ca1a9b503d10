"""Readers and writers for input tables, CSV files, the data lake, scratch space, catalogs and databases."""
