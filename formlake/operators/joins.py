"""Join and union helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    expr,
    last,
    lit,
    struct,
)

from formlake.functions.times import utc_day


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with a matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def filter_new_rows(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``stored``; see :func:`null_safe_anti_join`.

    The first key must be non-null and increase over time. Only the key range of ``df`` is read
    from ``stored``, so data skipping can prune older files.
    """
    min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
    return null_safe_anti_join(
        df, stored.filter(col(keys[0]).between(min_key, max_key)), keys
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{key} AS other_{key}" for key in keys))
    return df.join(
        other_keys, expr(" AND ".join(f"{k} <=> other_{k}" for k in keys)), how
    )


def join_daily_as_of(
    df: DataFrame,
    time_col: str,
    features: DataFrame,
    date_col: str,
    join_key: str = "respondent_id",
) -> DataFrame:
    """As-of join each row to the latest daily features available for its key at ``time_col``.

    ``features`` has one row per key and day, available from midnight at the end of that day. The
    window runs over distinct dates rather than input rows, so the work per key is bounded by the
    number of days.
    """
    feature_struct = struct(
        *(column for column in features.columns if column != join_key)
    )
    available_features = features.select(
        join_key, date_add(date_col, 1).alias("as_of"), feature_struct.alias("features")
    )
    dated_rows = df.withColumn("as_of", utc_day(time_col))
    lookup_dates = dated_rows.select(
        join_key, "as_of", lit(True).alias("asked")
    ).distinct()
    forward_fill_window = (
        Window.partitionBy(join_key)
        .orderBy("as_of", asc_nulls_first("asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_features = (
        available_features.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn(
            "features", last("features", ignorenulls=True).over(forward_fill_window)
        )
        .filter("asked")
        .select(join_key, "as_of", "features")
    )
    return dated_rows.join(as_of_features, [join_key, "as_of"], "left").select(
        *df.columns, "features.*"
    )
