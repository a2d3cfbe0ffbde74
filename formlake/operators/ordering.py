"""Skew-resistant ordering within groups: no single task processes all rows of a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from formlake.session import truncate_lineage

# Maximum number of rows from one group that a single task should sort.
MAX_GROUP_ROWS = 100_000


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Return the highest-ranked row per key, ordered by ``rank_by`` with nulls ranked lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    other_columns = [column for column in df.columns if column not in (*keys, *rank_by)]
    top_rows = df.groupBy(*keys).agg(
        F.max(struct(*rank_by, *other_columns)).alias("top")
    )
    return top_rows.selectExpr(
        *(name if name in keys else f"top.{name}" for name in df.columns)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the keys that have more than ``max_rows`` rows."""
    return df.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count")


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    crowded: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and its ``previous`` and ``next`` rows.

    Adjacent rows are structs of the ``order`` and ``carry`` columns. Keys must not be null, and
    the ordering must have no ties. ``crowded`` holds the hot keys from :func:`find_hot_keys`, over
    some or all of ``keys``. It only selects which groups are range-partitioned and never affects
    the result.
    """
    if crowded is None or crowded.isEmpty():
        return _order_with_single_window(df, keys, order, carry)
    small_groups = df.join(crowded, crowded.columns, "left_anti")
    large_groups = df.join(crowded, crowded.columns, "left_semi")
    return _order_with_single_window(small_groups, keys, order, carry).unionByName(
        _order_with_range_slices(large_groups, keys, order, carry)
    )


def _order_with_single_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    row_struct = struct(*order, *carry)
    return df.withColumns(
        {
            "position": row_number().over(group_window).cast("bigint"),
            "previous": lag(row_struct).over(group_window),
            "next": lead(row_struct).over(group_window),
        }
    )


def _order_with_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Range-partition each group, sort each slice, then combine them using row offsets and boundary rows."""
    # Range boundaries are nondeterministic, so materialize the slices once for both consumers.
    sliced = truncate_lineage(
        df.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )
    slice_keys = [*keys, "slice"]
    row_struct = struct(*order, *carry)
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    slice_boundaries = (
        sliced.groupBy(*slice_keys)
        .agg(
            count("*").alias("slice_rows"),
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
        )
        .select(
            *slice_keys,
            (F.sum("slice_rows").over(slice_window) - col("slice_rows")).alias(
                "rows_before"
            ),
            lag("tail").over(slice_window).alias("row_before"),
            lead("head").over(slice_window).alias("row_after"),
        )
    )
    return (
        _order_with_single_window(sliced, slice_keys, order, carry)
        .join(slice_boundaries, slice_keys)
        .selectExpr(
            *df.columns,
            "rows_before + position AS position",
            "coalesce(previous, row_before) AS previous",
            "coalesce(next, row_after) AS next",
        )
    )
