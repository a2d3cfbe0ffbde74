"""Internal consistency of a template's ratings: Cronbach's alpha and per-item statistics.

All statistics are ratios of variances and covariances, which are computed exactly from integer sums.
Zero variance is therefore detected reliably, and results don't depend on row order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.scoring import (
    filter_rating_questions,
    collect_submission_ratings,
)


def compute_item_reliability(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute alpha, alpha if item deleted and item-rest correlation for each rating question.

    Only complete ``cases`` are used: submissions that rate every item. A statistic is null where
    it would divide by zero, such as with fewer than two cases or items.
    """
    template_window = Window.partitionBy("template_id")
    items = filter_rating_questions(questions).select(
        *QUESTION_KEYS, count("*").over(template_window).cast("int").alias("items")
    )
    scaled_covariances = (
        collect_submission_ratings(submissions, responses, questions)
        .join(items.select("template_id", "items").distinct(), "template_id")
        .filter("size(ratings) = items")
        .withColumn(
            "total",
            expr("aggregate(ratings.rating, 0L, (total, rating) -> total + rating)"),
        )
        .selectExpr("template_id", "total", "inline(ratings)")
        .withColumn("rest", expr("total - rating"))
        .groupBy(*QUESTION_KEYS)
        .agg(
            count("*").alias("cases"),
            *(
                expr(_build_scaled_covariance_expr(name, name)).alias(f"{name}_spread")
                for name in ("rating", "total", "rest")
            ),
            expr(_build_scaled_covariance_expr("rating", "rest")).alias("joint_spread"),
        )
    )
    return (
        items.join(scaled_covariances, list(QUESTION_KEYS), "left")
        .withColumn("item_spreads", F.sum("rating_spread").over(template_window))
        .selectExpr(
            *QUESTION_KEYS,
            "items",
            "zeroifnull(cases) AS cases",
            f"{_build_cronbach_alpha_expr('items', 'item_spreads', 'total_spread')} AS alpha",
            f"{_build_cronbach_alpha_expr('(items - 1)', 'item_spreads - rating_spread', 'rest_spread')} AS alpha_without",
            "round(try_divide(joint_spread, sqrt(rating_spread * rest_spread)), 9) AS rest_correlation",
        )
    )


def _build_scaled_covariance_expr(left: str, right: str) -> str:
    """Build SQL for the sample covariance scaled by n * (n - 1), a factor that cancels in every ratio."""
    product_sum, left_sum = (
        f"cast(sum({value}) AS decimal(38))" for value in (f"{left} * {right}", left)
    )
    return f"double(count(*) * {product_sum} - {left_sum} * sum({right}))"


def _build_cronbach_alpha_expr(
    item_count: str, item_variance_sum: str, total_variance: str
) -> str:
    return f"round(try_divide({item_count}, {item_count} - 1) * (1 - try_divide({item_variance_sum}, {total_variance})), 9)"
