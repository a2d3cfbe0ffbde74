"""Predict respondent churn, defined as no submissions within the horizon after a cutoff date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    unix_date,
    zeroifnull,
)

from formlake.functions.times import utc_day
from formlake.ml.classifiers import fit_classifier, with_probabilities
from formlake.operators.features import CHURN_HORIZON

TRAILING_DAYS = (30, 90, 180)

# Counts and durations are heavy-tailed, so every feature is log1p-transformed.
FEATURES = (
    "days_since_last",
    "days_since_first",
    "usual_gaps_missed",
    "submissions_total",
    *(f"submissions_{days}d" for days in TRAILING_DAYS),
)

# Number and spacing of training cutoffs. Each cutoff contributes one labelled row per respondent.
TRAINING_CUTOFFS = 3
CUTOFF_SPACING = timedelta(days=90)


def training_cutoffs(
    until: date, n_cutoffs: int, horizon: timedelta = CHURN_HORIZON
) -> list[date]:
    """Return the latest ``n_cutoffs`` cutoff dates whose full horizon falls before ``until``."""
    return [until - horizon - step * CUTOFF_SPACING for step in range(n_cutoffs)]


def respondents_at(submissions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return one row per respondent and cutoff (``as_of``), for cutoffs after their first submission."""
    return (
        submissions.groupBy("respondent_id")
        .agg(utc_day(F.min("submitted_at")).alias("first_day"))
        .withColumn("as_of", explode(lit(sorted(set(cutoffs)))))
        .filter("first_day < as_of")
        .drop("first_day")
    )


def examples(
    submissions: DataFrame,
    observation_points: DataFrame,
    horizon: timedelta = CHURN_HORIZON,
) -> DataFrame:
    """Build point-in-time features and the ``churned`` label.

    Returns one row per distinct ``respondent_id`` and ``as_of`` date in ``observation_points``.
    Features use data before the start of that day, and the label uses data from then on.
    Submissions are pre-aggregated by day, so each window partition has at most one row per date.
    """
    daily_counts = (
        submissions.select(
            "respondent_id", utc_day("submitted_at").alias("as_of"), lit(1).alias("n")
        )
        .unionByName(observation_points.selectExpr("respondent_id", "as_of", "0 AS n"))
        .groupBy("respondent_id", "as_of")
        .agg(F.sum("n").alias("submissions"), expr("any(n = 0) AS is_point"))
    )
    window = Window.partitionBy("respondent_id").orderBy(unix_date("as_of"))
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    active_day = expr("if(submissions > 0, as_of, NULL)")
    total = F.sum("submissions")
    days_since_last = datediff("as_of", F.max(active_day).over(history_window))
    days_since_first = datediff("as_of", F.min(active_day).over(history_window))
    raw_features = {
        "days_since_last": days_since_last,
        "days_since_first": days_since_first,
        "usual_gaps_missed": days_since_last
        * count(active_day).over(history_window)
        / days_since_first,
        "submissions_total": total.over(history_window),
        **{
            f"submissions_{n}d": total.over(window.rangeBetween(-n, -1))
            for n in TRAILING_DAYS
        },
    }
    return (
        daily_counts.select(
            "respondent_id",
            "as_of",
            "is_point",
            *(log1p(zeroifnull(raw_features[name])).alias(name) for name in FEATURES),
            (total.over(window.rangeBetween(0, horizon.days - 1)) == 0).alias(
                "churned"
            ),
        )
        .filter("is_point")
        .drop("is_point")
    )


def train(history: DataFrame, cutoffs: Sequence[date]) -> PipelineModel:
    """Fit a logistic regression model on the examples at the given cutoffs."""
    training = history.filter(col("as_of").isin(*cutoffs))
    classifier = LogisticRegression(regParam=0.01, tol=1e-4)
    return fit_classifier(
        training.withColumnRenamed("churned", "label"), FEATURES, classifier
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``churn_probability`` to a DataFrame of features."""
    scored = with_probabilities(model, df)
    return scored.selectExpr(*df.columns, "probabilities[1] AS churn_probability")
