"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write output also accept `output_dir`, which defaults to a new subdirectory of the shared output directory.
Modules ending in `_sql` contain the equivalent DuckDB SQL, which the tests use as reference implementations.
"""
