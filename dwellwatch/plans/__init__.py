"""Predefined queries over a folder of raw tables.

Each query takes a SparkSession and the input folder, and returns a DataFrame. Time-dependent
queries take the current time as `now`. Queries that persist data take the warehouse folder as
`output`, which defaults to a new temporary folder.

Each module has a companion module of DuckDB reference queries that produce the same results,
written for clarity rather than scale. The tests compare the two implementations.
"""
