"""Predefined queries over a folder of ``<table>.parquet`` files, each called as ``query(spark, folder)``.

Queries never modify the input folder; those that load or publish data write to scratch space. A companion
``<module>_sql`` module defines the equivalent DuckDB SQL, which the tests use to verify the results.
"""
