"""Evaluate churn predictions against actual outcomes: confusion matrix, calibration and ranking."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from formlake.functions.times import (
    to_microseconds,
    start_of_day,
    period_number,
    utc_month,
)
from formlake.operators.features import CHURN_HORIZON

CHURN_THRESHOLD = 0.5

# Scores are bucketed into narrow log-odds bands for ranking, which also spreads out scores
# clustered near 0 or 1. The range of a double allows fewer than a million such bands.
BANDS_PER_LOGIT = 1024


def judged_predictions(
    predictions: DataFrame,
    submissions: DataFrame,
    as_of: date,
    horizon: timedelta = CHURN_HORIZON,
) -> DataFrame:
    """Deduplicate predictions and add the ground-truth label ``churned``.

    The label is null if the score is invalid or the horizon has not elapsed by ``as_of``.

    Submissions are bucketed into periods as long as the horizon. A horizon spans two consecutive
    periods, so the label depends only on the last submission of the earlier period and the first
    of the later one, and each prediction joins at most one row.
    """
    activity = (
        submissions.select(
            "respondent_id",
            "submitted_at",
            period_number("submitted_at", horizon).alias("own"),
        )
        .selectExpr("*", "explode(array(own, own - 1)) AS period")
        .groupBy("respondent_id", "period")
        .agg(
            expr("max(if(period = own, submitted_at, NULL)) AS last_within"),
            expr("min(if(period < own, submitted_at, NULL)) AS first_after"),
        )
    )
    is_retained = f"""last_within > predicted_at
        OR unix_micros(first_after) - unix_micros(predicted_at) <= {to_microseconds(horizon)}"""
    is_evaluable = expr("churn_score BETWEEN 0 AND 1") & (
        col("predicted_at") <= start_of_day(as_of - horizon)
    )
    return (
        predictions.distinct()
        .withColumn("period", period_number("predicted_at", horizon))
        .join(activity, ["respondent_id", "period"], "left")
        .withColumn("churned", when(is_evaluable, expr(f"({is_retained}) IS NOT TRUE")))
        .select(*predictions.columns, "churned")
    )


def compute_confusion_metrics(
    predictions: DataFrame, threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per model version.

    Churn is the positive class.
    """
    predicted_positive = f"churn_score >= {threshold}D"
    counts = predictions.groupBy("model_version").agg(
        expr(f"count_if(churned AND {predicted_positive}) AS true_positives"),
        expr(f"count_if(NOT churned AND {predicted_positive}) AS false_positives"),
        expr(f"count_if(churned AND NOT {predicted_positive}) AS false_negatives"),
        expr(f"count_if(NOT churned AND NOT {predicted_positive}) AS true_negatives"),
        expr("count_if(churned IS NULL) AS unjudged"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS churn_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS churn_recall",
    )


def compute_monthly_metrics(predictions: DataFrame) -> DataFrame:
    """Compute calibration and ranking metrics of labeled predictions per model version and month."""
    labeled = predictions.filter("churned IS NOT NULL").withColumn(
        "month_start", utc_month("predicted_at")
    )
    metrics = evaluate_scores(
        labeled, ["model_version", "month_start"], "churn_score", "churned"
    )
    return metrics.withColumnRenamed("positive_rate", "churn_rate")


def evaluate_scores(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``predictions``, ``positive_rate``, ``mean_score``, ``brier`` and ``auc`` per key.

    The AUC is exact: it counts the pairs in which a positive outscores a negative, with ties
    counting as half. Pairs are counted within each narrow score band and then between bands, which
    avoids sorting all of a key's rows in one partition.
    """
    per_score = df.groupBy(*keys, col(score_col).alias("score")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )

    def count_concordant_pairs(window: WindowSpec) -> Column:
        return col("positives") * (
            F.sum("negatives").over(window) - expr("double(negatives)")
        )

    log_odds = "ln(greatest(score, 1e-300) / greatest(1 - score, 1e-300))"
    pairs_within_band = count_concordant_pairs(
        Window.partitionBy(*keys, "band").orderBy("score")
    )
    per_band = (
        per_score.withColumn("band", expr(f"floor({log_odds} * {BANDS_PER_LOGIT})"))
        .withColumn("wins", pairs_within_band + expr("positives / 2 * negatives"))
        .groupBy(*keys, "band")
        .agg(
            expr("sum((positives + negatives) * score) AS score_sum"),
            expr(
                "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) AS error_sum"
            ),
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")),
        )
    )
    pairs_between_bands = count_concordant_pairs(
        Window.partitionBy(*keys).orderBy("band")
    )
    return (
        per_band.withColumn("wins", col("wins") + pairs_between_bands)
        .withColumn("size", expr("positives + negatives"))
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("predictions"),
            expr("sum(positives) / sum(size) AS positive_rate"),
            expr("sum(score_sum) / sum(size) AS mean_score"),
            expr("sum(error_sum) / sum(size) AS brier"),
            expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )
