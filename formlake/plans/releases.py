"""Publish the overview mart only when its upstream data passes the data tests."""

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from formlake.functions.columns import create_literal_df
from formlake.operators.marts import build_overview_query
from formlake.plans.quality import run_silver_tests
from formlake.sources.datasets import Source, read_snapshot, read_table
from formlake.sources.folders import Marker
from formlake.sources.lakehouse import Lakehouse

PUBLISHED_MART = "gold.published_overview"
MART_RUNS = "audit.overview_runs"

_RUN_SCHEMA = """run_number int, decision string, tolerated_percent double, error string,
    tests array<struct<table_name string, column_name string, test_name string,
        checked_rows bigint, failing_rows bigint, passed boolean, is_blocking boolean>>"""

log = logging.getLogger(__name__)


def publish_tested_mart(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    blocking: Sequence[str] = ("not_null",),
    tolerated_percent: float = 0.0,
) -> DataFrame:
    """Overwrite the published overview if silver passes the blocking tests; otherwise keep the previous version.

    ``blocking`` selects tests from ``data_test_report`` as TEST or TEST:COLUMN. Each may fail on up to
    ``tolerated_percent`` of its rows. Every run is recorded with its test results and decision:
    published, blocked, or failed, in which case the error is also re-raised. Returns the currently
    published mart, with this run's number and the total failing row count of its blocking tests.
    """
    lake = lake or Lakehouse.scratch(spark)
    mart = lake.table(PUBLISHED_MART)
    runs = lake.table(MART_RUNS)
    run_number = Marker(runs.journal / "runs").advance()
    run = {
        "run_number": run_number,
        "tolerated_percent": tolerated_percent,
        "decision": "failed",
    }
    try:
        submissions, responses = (
            read_snapshot(spark, source, name)
            for name in ("submission_facts", "response_facts")
        )
        report = run_silver_tests(
            submissions, responses, read_table(spark, source, "templates")
        )
        run["tests"] = _mark_blocking_tests(
            [test.asDict() for test in report.collect()], blocking
        )
        blocking_tests = [test for test in run["tests"] if test["is_blocking"]]
        overview = spark.sql(
            build_overview_query("{responses}", exact=True), responses=responses
        )
        candidate = overview.withColumn("published_run", lit(run_number))
        if all(
            _is_within_tolerance(test, tolerated_percent) for test in blocking_tests
        ):
            mart.replace(candidate)
            run["decision"] = "published"
        else:
            run["decision"] = "blocked"
    except Exception as error:
        run["error"] = str(error)
        raise
    finally:
        level = logging.INFO if run["decision"] == "published" else logging.WARNING
        log.log(level, "run %d of %s: %s", run_number, mart.full_name, run["decision"])
        runs.append(
            create_literal_df(spark, [run], _RUN_SCHEMA).withColumn(
                "ended_at", current_timestamp()
            )
        )
    failing_rows = sum(test["failing_rows"] for test in blocking_tests)
    published = mart.read() if mart.exists() else candidate.limit(0)
    return published.selectExpr(
        f"{run_number} AS run_number", "*", f"{failing_rows}L AS failing_rows"
    )


def _mark_blocking_tests(tests: list[dict], blocking: Sequence[str]) -> list[dict]:
    """Add ``is_blocking`` to each test. Reject unknown names so a typo can't bypass the quality gate."""
    selectors_per_test = [
        {test["test_name"], f"{test['test_name']}:{test['column_name']}"}
        for test in tests
    ]
    if unknown := set(blocking).difference(*selectors_per_test):
        raise ValueError(f"There is no data test named {', '.join(sorted(unknown))}.")
    return [
        test | {"is_blocking": not selectors.isdisjoint(blocking)}
        for test, selectors in zip(tests, selectors_per_test, strict=True)
    ]


def _is_within_tolerance(test: dict, percent: float) -> bool:
    return 100 * test["failing_rows"] <= Fraction(str(percent)) * test["checked_rows"]
