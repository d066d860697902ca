"""Predefined analytical queries. Each takes a SparkSession and the folder containing the input tables.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a
reference. Queries that write output use a new folder under ``spark.checkpoint.dir``.
"""
