"""Batch jobs: each reads its input tables, applies operators and returns its result.

Jobs that write tables take a ``lake`` argument, which defaults to a new scratch lakehouse. The
``sql`` folder holds DuckDB SQL reference implementations of the relational jobs, which the tests
compare results against.
"""
