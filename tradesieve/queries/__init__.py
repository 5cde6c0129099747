"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that run a job use a new scratch store and never modify the data directory.

Most queries have a matching ``*_SQL`` constant with the equivalent DuckDB SQL, written for clarity
rather than performance. It documents the query, and the tests compare the two results.
"""
