"""Predefined queries over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL. That SQL
is written for clarity rather than scale, and the tests validate the queries against it.
"""
