"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a scratch directory. To keep the files, call the job with an output directory.
Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
