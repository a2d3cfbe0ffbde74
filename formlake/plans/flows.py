"""End-to-end pipelines that process several lakehouse layers in one run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formlake import names
from formlake.operators.events import decode_responses_losslessly
from formlake.plans.intake import store_and_publish
from formlake.plans.marts import create_overview_view, create_staging_view
from formlake.plans.quality import report_null_question_keys
from formlake.session import run_together
from formlake.sources.datasets import Source, read_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topics
from formlake.streaming.ingest import rebuild_silver, run_ingest, backfill_history

QUESTION_OVERVIEW = "gold.question_overview"
REPLAYED_RESPONSES = "silver.replayed_responses"


def refresh_lakehouse(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Ingest pending responses, check data quality, and rebuild the gold overview with exact counts.

    The first refresh of a lakehouse backfills its history from the dataset's silver responses.
    """
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    overview = lake.table(QUESTION_OVERVIEW)
    backfill_history(lake, source, topics, "silver_responses")
    create_staging_view(lake, lake.full_name(names.SILVER_RESPONSES))
    overview.create_if_absent(create_overview_view(lake, exact=True))

    run_ingest(lake, topics, ["bronze_responses", "silver_responses"])
    run_together(
        spark,
        lambda: report_null_question_keys(
            lake, lake.table(names.STAGED_RESPONSES).read()
        ),
        lambda: overview.replace(create_overview_view(lake, exact=True)),
    )
    return overview.read()


def requests_to_overview(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Run the full pipeline: accept, store and publish requests, ingest, and return the overview."""
    lake = lake or Lakehouse.scratch(spark)
    topics = topics or lake.topics()
    store_and_publish(read_table(spark, source, "api_requests"), source, lake, topics)
    run_ingest(lake, topics)
    create_staging_view(lake, lake.full_name(names.SILVER_RESPONSES))
    return create_overview_view(lake, exact=True)


def replay_raw_responses(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Replay the topic's retained responses, preserving top-level arrays that silver's map type drops."""
    lake = lake or Lakehouse.scratch(spark)
    messages = (topics or Topics.in_folder(source)).responses.read(spark)
    return (
        lake.table(REPLAYED_RESPONSES)
        .replace(decode_responses_losslessly(messages))
        .read()
    )


def rebuild_silver_from_bronze(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
    offline: bool = False,
) -> DataFrame:
    """Rebuild both silver tables from bronze alone, regardless of their current state.

    Unless ``offline`` is set, bronze first catches up with the topics. Stop ingestion while this job
    runs; it resumes on the rebuilt tables afterwards. A table whose rebuild fails is left unchanged.
    """
    lake = lake or Lakehouse.scratch(spark)
    if not offline:
        run_ingest(
            lake,
            topics or Topics.in_folder(source),
            ["bronze_submissions", "bronze_responses"],
        )
    submissions, responses = run_together(
        spark,
        partial(rebuild_silver, lake, "submissions"),
        partial(rebuild_silver, lake, "responses"),
    )
    return submissions.selectExpr("'submissions' AS topic", "*").unionByName(
        responses.selectExpr("'responses' AS topic", "*"), allowMissingColumns=True
    )
