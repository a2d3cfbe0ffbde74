"""Data quality checks. They return the failing rows or their counts, and never raise."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from formlake.functions import variants
from formlake.functions.answers import json_answer, is_valid_rating, option_labels
from formlake.functions.times import parse_event_time
from formlake.operators.joins import union_all


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(isnull(column))


def count_limit_violations(
    df: DataFrame, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Count, per ``key`` and column, the rows whose value is null or exceeds its maximum length."""
    violation_structs = ", ".join(
        f"""struct('{column}' AS column_name, CASE
            WHEN {column} IS NULL THEN 'null_value'
            WHEN length({column}) > {limit} THEN 'too_long' END AS reason)"""
        for column, limit in max_lengths.items()
    )
    within_limits = " AND ".join(
        f"length({column}) <= {limit}" for column, limit in max_lengths.items()
    )
    return (
        df.filter(f"({within_limits}) IS NOT TRUE")
        .selectExpr(key, f"inline(array({violation_structs}))")
        .filter("reason IS NOT NULL")
        .groupBy(key, "column_name", "reason")
        .agg(count("*").alias("row_count"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``. Null keys are skipped."""
    return _count_rows_per_key(df, keys).filter("row_count > 1")


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign key values that have no matching parent, with their ``row_count``.

    Both sides are aggregated to one row per key first, so hot keys can't skew the join.
    An outer join is used because Catalyst would push an anti join below that aggregation.
    """
    parent_keys = parents.selectExpr(f"{key} AS parent_key").distinct()
    joined = _count_rows_per_key(children, [key]).join(
        parent_keys, expr(f"{key} = parent_key"), "left"
    )
    return joined.filter("parent_key IS NULL").drop("parent_key")


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return non_null_df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_out_of_domain_answers(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return stored answers with an unknown question, an unknown option or an out-of-range rating.

    Intake accepts these answers, so they are only reported.
    """
    domains = questions.select(
        "template_id", "question_key", "question_type", option_labels().alias("labels")
    )

    def is_unknown_option(choice: Column) -> Column:
        return ~coalesce(array_contains("labels", choice), lit(False))

    is_invalid_multi_select = exists(
        variants.array_elements(json_answer()),
        lambda option: is_unknown_option(variants.string(option)),
    )
    is_invalid_single_select = expr("NOT array_contains(labels, answer_text)")
    question_type = col("question_type")
    reason = (
        when(question_type.isNull(), "unknown_question")
        .when((question_type == "rating") & ~is_valid_rating(), "rating_out_of_range")
        .when(
            (question_type == "single_select") & is_invalid_single_select,
            "unknown_option",
        )
        .when(
            (question_type == "multi_select") & is_invalid_multi_select,
            "unknown_option",
        )
    )
    return (
        responses.join(
            submissions.select("submission_id", "template_id"), "submission_id"
        )
        .join(domains, ["template_id", "question_key"], "left")
        .select(
            "response_id",
            "submission_id",
            "template_id",
            "question_key",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def find_answer_count_mismatches(
    submission_facts: DataFrame, response_facts: DataFrame
) -> DataFrame:
    """Return submissions whose declared answer count is missing or differs from the count in silver."""
    combined_facts = union_all(
        [
            submission_facts.selectExpr(
                "submission_id",
                "true AS is_header",
                "answer_count",
                "string(NULL) AS question_key",
            ),
            response_facts.selectExpr(
                "submission_id",
                "false AS is_header",
                "int(NULL) AS answer_count",
                "question_key",
            ),
        ]
    )
    state_expr = """CASE
        WHEN NOT any(is_header) THEN 'no_header'
        WHEN max(answer_count) IS NULL THEN 'unknown_count'
        WHEN count(DISTINCT question_key) < max(answer_count) THEN 'short'
        WHEN count(DISTINCT question_key) > max(answer_count) THEN 'surplus'
    END"""
    return (
        combined_facts.filter("submission_id IS NOT NULL")
        .groupBy("submission_id")
        .agg(
            F.max("answer_count").alias("declared_answers"),
            count_distinct("question_key").alias("received_answers"),
            expr(state_expr).alias("state"),
        )
        .filter("state IS NOT NULL")
    )


@dataclass(frozen=True)
class RowTest:
    """A row-level data test, evaluated on each row independently."""

    column: str
    name: str
    fails: Column


@dataclass(frozen=True)
class KeyTest:
    """A uniqueness test on ``column``, or a referential integrity test if ``parents`` is given."""

    column: str
    name: str
    parents: DataFrame | None = None

    def offending_keys(self, df: DataFrame) -> DataFrame:
        """Return the key values that fail the test, with their ``row_count``."""
        if self.parents is None:
            return find_duplicate_keys(df, [self.column])
        return find_orphan_keys(df, self.parents, self.column)


def not_null(column: str) -> RowTest:
    """Test that the column is not null. Nulls pass all other tests."""
    return RowTest(column, "not_null", isnull(column))


def accepted_values(column: str, *values: str) -> RowTest:
    """Test that the column holds one of ``values``."""
    return RowTest(column, "accepted_values", ~col(column).isin(*values))


def valid_time(column: str) -> RowTest:
    """Test that the column holds a valid ISO timestamp."""
    return RowTest(
        column, "valid_time", isnotnull(column) & isnull(parse_event_time(column))
    )


def unique(column: str) -> KeyTest:
    """Test that the column is unique. All rows that share a duplicate value fail."""
    return KeyTest(column, "unique")


def relationships(column: str, parents: DataFrame) -> KeyTest:
    """Test that each value exists in the column of the same name in ``parents``."""
    return KeyTest(column, "relationships", parents)


def run_tests(
    table_name: str, df: DataFrame, tests: Sequence[RowTest | KeyTest]
) -> DataFrame:
    """Return one row per test with its failing row count. All row-level tests share a single scan."""

    def build_result(test: RowTest | KeyTest, failing_rows: Column) -> Column:
        return struct(
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            failing_rows.alias("failing_rows"),
        )

    row_results = [
        build_result(t, count_if(t.fails)) for t in tests if isinstance(t, RowTest)
    ]
    result_dfs = [
        df.agg(count("*").alias("size"), array(*row_results).alias("results"))
    ]
    result_dfs += [
        test.offending_keys(df).agg(
            lit(None).alias("size"),
            array(build_result(test, zeroifnull(F.sum("row_count")))).alias("results"),
        )
        for test in tests
        if isinstance(test, KeyTest)
    ]
    return (
        union_all(result_dfs)
        .withColumn("table_name", lit(table_name))
        .withColumn(
            "checked_rows", F.max("size").over(Window.partitionBy("table_name"))
        )
        .selectExpr("table_name", "checked_rows", "inline(results)")
        .selectExpr(
            "table_name",
            "column_name",
            "test_name",
            "checked_rows",
            "failing_rows",
            "failing_rows = 0 AS passed",
        )
    )
