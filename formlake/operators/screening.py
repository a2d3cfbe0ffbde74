"""Detect careless responding, such as straight-lining, from a submission's ratings.

Careless submissions inflate a questionnaire's reliability and distort its benchmarks. The longest
run of equal ratings and their standard deviation are the usual screening metrics (Curran, "Methods
for the detection of carelessly invalid responses in survey data", 2016).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    array_remove,
    col,
    collect_list,
    expr,
    get,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from formlake.operators.scoring import SUBMISSION_COLUMNS, ratings


def detect_rating_patterns(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame, min_ratings: int
) -> DataFrame:
    """Compute ``longest_run``, ``rating_stddev`` and ``pattern`` for each submission with ratings.

    Ratings are ordered by question ordinal, then key, and skipped questions don't break a run. The
    pattern is "too_short" below ``min_ratings``, else "straight_line" if all are equal,
    "alternating" if two values alternate, or "varied". The aggregation reuses the partitioning of
    the join, and group size is bounded by the number of questions in the form.
    """
    if min_ratings < 3:
        raise ValueError("A pattern needs at least three ratings.")
    ordered_ratings = sort_array(
        collect_list(struct("ordinal", "question_key", "rating"))
    )["rating"]
    rating_stats = (
        ratings(submissions, responses, questions)
        .groupBy(*SUBMISSION_COLUMNS)
        .agg(
            ordered_ratings.alias("sheet"),
            F.round(stddev_pop("rating"), 9).alias("rating_stddev"),
        )
        .withColumns(
            {
                "ratings": size("sheet"),
                "longest_run": _compute_longest_run(col("sheet")),
            }
        )
    )
    pattern = (
        when(col("ratings") < min_ratings, "too_short")
        .when(expr("longest_run = ratings"), "straight_line")
        .when(
            expr("slice(sheet, 1, ratings - 2) = slice(sheet, 3, ratings)"),
            "alternating",
        )
        .otherwise("varied")
    )
    return rating_stats.select(
        *SUBMISSION_COLUMNS,
        "ratings",
        "longest_run",
        "rating_stddev",
        pattern.alias("pattern")
    )


def _compute_longest_run(values: Column) -> Column:
    """Return the length of the longest run of consecutive equal values in an array."""
    change_indices = transform(
        values, lambda value, i: when(~value.eqNullSafe(get(values, i - 1)), i)
    )
    run_starts = array_compact(change_indices)
    run_ends = array_append(array_remove(run_starts, 0), size(values))
    return array_max(zip_with(run_starts, run_ends, lambda start, end: end - start))
