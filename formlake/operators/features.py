"""Point-in-time correct features and labels per respondent.

Submissions are pre-aggregated by day or month before any window function is applied, so even the
most active respondent's partition has at most one row per day or month.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    unix_date,
    when,
)

from formlake.functions.times import start_of_day, utc_day, utc_month
from formlake.operators.joins import join_daily_as_of
from formlake.operators.scoring import compute_submission_scores, with_rating_totals

# A respondent has churned after this long without a submission.
CHURN_HORIZON = timedelta(days=90)
READY_SCORE = 4
AT_RISK_SCORE = 2
RECENT_DAYS = 30


def compute_velocity(submissions: DataFrame) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day submission counts per respondent and active day."""
    window = Window.partitionBy("respondent_id").orderBy(unix_date("activity_date"))
    rolling_counts = {
        f"submissions_{days}d": F.sum("submissions_1d").over(
            window.rangeBetween(1 - days, 0)
        )
        for days in (7, 30)
    }
    return (
        submissions.groupBy(
            "respondent_id", utc_day("submitted_at").alias("activity_date")
        )
        .agg(count("*").alias("submissions_1d"))
        .withColumns(rolling_counts)
    )


def with_velocity_as_of(
    labels: DataFrame, time_col: str, submissions: DataFrame
) -> DataFrame:
    """Join each label to its respondent's latest complete velocity row as of ``time_col``."""
    features = compute_velocity(submissions).withColumnRenamed(
        "activity_date", "feature_date"
    )
    return join_daily_as_of(labels, time_col, features, "feature_date")


def compute_cohort_retention(submissions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first submission."""
    active_months = submissions.select(
        "respondent_id", utc_month("submitted_at").alias("month")
    )
    months_since = expr("int(months_between(month, cohort_month)) AS months_since")
    # All members are active in the cohort's first month, so the maximum active count is its size.
    cohort_size = F.max("active_respondents").over(Window.partitionBy("cohort_month"))
    return (
        active_months.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("respondent_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_respondents"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_respondents",
        )
        .withColumn("active_share", expr("active_respondents / cohort_size"))
    )


def build_monthly_snapshots(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Build start-of-month feature snapshots from ``first_month`` to ``last_month``, inclusive.

    Each snapshot has one row per respondent with a submission before the snapshot date.
    """
    if first_month.day != 1 or last_month.day != 1 or last_month < first_month:
        raise ValueError(
            "Snapshots run from the first of a month to the first of a later or equal one."
        )
    prior_submissions = submissions.filter(
        col("submitted_at") < start_of_day(last_month)
    )
    # A submission first counts in the next month's snapshot. February is shorter than RECENT_DAYS,
    # so a submission can count as recent in two consecutive snapshots.
    monthly_activity = (
        with_rating_totals(prior_submissions, responses, questions)
        .withColumn("day", utc_day("submitted_at"))
        .withColumn("enters", greatest(date_add(last_day("day"), 1), lit(first_month)))
        .groupBy("respondent_id", "enters")
        .agg(
            count("*").alias("submissions"),
            expr(f"count_if(datediff(enters, day) <= {RECENT_DAYS}) AS recent"),
            expr(
                f"count_if(datediff(add_months(enters, 1), day) <= {RECENT_DAYS}) still_recent"
            ),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("ratings").alias("ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    window = Window.partitionBy("respondent_id").orderBy("enters")
    valid_through = coalesce(
        add_months(lead("enters").over(window), -1), lit(last_month)
    )
    is_consecutive_month = add_months(lag("enters").over(window), 1) == col("enters")
    carried_over = when(
        is_consecutive_month, lag("still_recent").over(window)
    ).otherwise(0)
    running_totals = monthly_activity.withColumns(
        {
            "recent": col("recent") + carried_over,
            **{
                name: F.sum(name).over(window)
                for name in ("submissions", "ratings", "rating_sum")
            },
            "first_day": F.min("first_day").over(window),
            "holds_until": valid_through,
        }
    )
    snapshots_expr = "posexplode(sequence(enters, holds_until, INTERVAL 1 MONTH)) (age, snapshot_date)"
    return running_totals.selectExpr("*", snapshots_expr).selectExpr(
        "respondent_id",
        "snapshot_date",
        "submissions AS submissions_total",
        "CASE age WHEN 0 THEN recent WHEN 1 THEN still_recent ELSE 0 END AS submissions_30d",
        "datediff(snapshot_date, last_day) AS days_since_last",
        "trunc(first_day, 'month') AS cohort_month",
        "ratings",
        "try_divide(rating_sum, ratings) AS avg_rating",
    )


def build_outcome_labels(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    cutoff: date,
    horizon: timedelta = CHURN_HORIZON,
) -> DataFrame:
    """Label respondents seen before ``cutoff`` by their activity in the following ``horizon``."""
    submitted_at = col("submitted_at")
    respondents = (
        submissions.filter(submitted_at < start_of_day(cutoff))
        .select("respondent_id")
        .distinct()
    )
    in_horizon = submissions.filter(
        (submitted_at >= start_of_day(cutoff))
        & (submitted_at < start_of_day(cutoff + horizon))
    )
    outcomes = (
        compute_submission_scores(in_horizon, responses, questions)
        .groupBy("respondent_id")
        .agg(count("*").alias("submissions"), avg("score").alias("mean_score"))
    )
    # Round to nine decimals so floating-point summation order cannot move a mean across a threshold.
    return (
        respondents.withColumn("label_time", start_of_day(cutoff))
        .join(outcomes, "respondent_id", "left")
        .selectExpr(
            "respondent_id",
            "label_time",
            "zeroifnull(submissions) AS horizon_submissions",
            "submissions IS NULL AS churned",
            "mean_score",
            f"round(mean_score, 9) >= {READY_SCORE} AS ready",
            f"round(mean_score, 9) <= {AT_RISK_SCORE} AS at_risk",
        )
    )
