"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write output do so in
a scratch lake and return the data read back from it. Where a result can be expressed in plain SQL, the `..._SQL`
constant below the query is a DuckDB reference implementation, written for clarity rather than scalability; the
tests compare the two.
"""
