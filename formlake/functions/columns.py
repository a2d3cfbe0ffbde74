"""Helpers for building column expressions and literal DataFrames."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, get, inline, lit, transform
from pyspark.sql.types import StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how many branches of ``body`` reference it."""
    return get(transform(array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into each predicate that it pushes down, but cannot push
    those predicates through a generator. A ``select`` can contain only one such column.
    """
    return explode(array(value))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type from Python lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few report rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{schema_ddl}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of ``schema``."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
