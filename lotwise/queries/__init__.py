"""Predefined queries over a folder of stored tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a scratch folder; call the job in `lotwise.plans` to persist the output. Most modules
have a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
