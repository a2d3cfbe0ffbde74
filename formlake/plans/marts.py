"""Gold tables and marts: per-question summaries, daily facts and dashboard rollups."""

from pyspark.sql import DataFrame, SparkSession

from formlake import names
from formlake.operators import answers, marts, scoring
from formlake.sources.datasets import (
    Source,
    read_answer_tables,
    read_table,
    get_table_relation,
)
from formlake.sources.lakehouse import Lakehouse

QUESTION_METRICS = "gold.fact_question_metric"
DAILY_REACH = "gold.daily_respondent_reach"


def create_staging_view(lake: Lakehouse, silver_responses: str) -> DataFrame:
    """Create the staging view over a relation of silver responses and return its rows."""
    return lake.create_view(
        names.STAGED_RESPONSES, marts.build_staging_query(silver_responses)
    )


def create_overview_view(lake: Lakehouse, exact: bool = False) -> DataFrame:
    """Create the overview mart over the staging view and return its rows."""
    query = marts.build_overview_query(lake.full_name(names.STAGED_RESPONSES), exact)
    return lake.create_view(names.OVERVIEW_MART + ("_exact" if exact else ""), query)


def stage_responses(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Expose the silver responses to SQL users as the staging view used by marts and tests."""
    lake = lake or Lakehouse.scratch(spark)
    return create_staging_view(
        lake, get_table_relation(spark, source, "response_facts")
    )


def question_overview_mart(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    exact: bool = False
) -> DataFrame:
    """Expose response count, mean score and distinct respondents per question as a non-materialized view."""
    lake = lake or Lakehouse.scratch(spark)
    stage_responses(spark, source, lake=lake)
    return create_overview_view(lake, exact)


def build_gold_question_summary(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    refresh: bool = False
) -> DataFrame:
    """Store response counts and mean numeric answers per question, overwriting only if ``refresh`` is set."""
    table = (lake or Lakehouse.scratch(spark)).table(names.QUESTION_SUMMARY)
    summary = marts.summarize_questions(read_table(spark, source, "response_facts"))
    return (
        table.replace(summary) if refresh else table.create_if_absent(summary)
    ).read()


def fact_question_metric(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Store counts and numeric totals per question and day, which roll up to the gold summary."""
    lake = lake or Lakehouse.scratch(spark)
    metrics = marts.compute_daily_question_metrics(
        read_table(spark, source, "response_facts")
    )
    return lake.table(QUESTION_METRICS).replace(metrics).read()


def numeric_answer_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each question's numeric answers using quantiles, which are robust to outliers."""
    return marts.compute_numeric_quantiles(read_table(spark, source, "response_facts"))


def respondent_reach_rollup(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Store daily sketches of distinct respondents per template, and merge them by month and overall."""
    lake = lake or Lakehouse.scratch(spark)
    daily_reach = marts.compute_daily_reach(read_table(spark, source, "response_facts"))
    return marts.roll_up_reach(lake.table(DAILY_REACH).replace(daily_reach).read())


def submission_kpi_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute submission KPIs by questionnaire, channel and month, with all subtotals."""
    templates = read_table(spark, source, "templates")
    return scoring.build_kpi_cube(templates, *read_answer_tables(spark, source))


def answer_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency of each choice, rating and boolean answer per closed-ended question."""
    return answers.value_distribution(*read_answer_tables(spark, source))
