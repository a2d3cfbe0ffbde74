"""Readiness and risk model: predict an outcome review's verdict from earlier ratings."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    log1p,
)

from formlake.functions.answers import MAX_RATING, MIN_RATING
from formlake.functions.times import utc_day
from formlake.ml.classifiers import fit_classifier, with_probabilities
from formlake.operators.joins import join_daily_as_of
from formlake.operators.scoring import ratings

VERDICTS = ("ready", "developing", "at_risk")
FEATURES = ("overall_level", "latest_level", "distance_from_neutral", "evidence")

NEUTRAL_RATING = (MIN_RATING + MAX_RATING) / 2
# Level features are the mean rating minus NEUTRAL_RATING, smoothed with this many neutral pseudo-ratings.
NEUTRAL_PRIOR_COUNT = 3


def examples(
    reviews: DataFrame,
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
) -> DataFrame:
    """Join each review to its respondent's rating features as of the preceding midnight.

    All features are 0 if the respondent had no ratings by then.
    """
    cumulative_window = Window.partitionBy("respondent_id").orderBy("rated_on")
    rating_count = F.sum("ratings").over(cumulative_window)
    deviation_sum = F.sum("excess").over(cumulative_window)
    daily_features = (
        ratings(submissions, responses, questions)
        .groupBy("respondent_id", utc_day("submitted_at").alias("rated_on"))
        .agg(
            count("*").alias("ratings"),
            F.sum(col("rating") - NEUTRAL_RATING).alias("excess"),
        )
        .select(
            "respondent_id",
            "rated_on",
            (deviation_sum / (rating_count + NEUTRAL_PRIOR_COUNT)).alias(
                "overall_level"
            ),
            expr(f"excess / (ratings + {NEUTRAL_PRIOR_COUNT}) AS latest_level"),
            log1p(rating_count).alias("evidence"),
        )
        .withColumn("distance_from_neutral", F.abs("overall_level"))
    )
    return join_daily_as_of(reviews, "reviewed_at", daily_features, "rated_on").fillna(
        0.0, FEATURES
    )


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose verdict is in ``VERDICTS``."""
    return reviews.filter(col("verdict").isin(*VERDICTS))


def train(review_examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on the examples that have a verdict."""
    label = array_position(lit(list(VERDICTS)), col("verdict")) - 1
    classifier = LogisticRegression(family="multinomial", regParam=0.005, tol=1e-4)
    labelled = filter_decided_reviews(review_examples).withColumn("label", label)
    return fit_classifier(labelled, FEATURES, classifier, len(VERDICTS))


def score(model: PipelineModel, review_examples: DataFrame) -> DataFrame:
    """Predict the verdict probabilities and the most likely verdict for each review."""
    argmax_position = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return with_probabilities(model, review_examples).select(
        "review_id",
        "respondent_id",
        "verdict",
        element_at(lit(list(VERDICTS)), argmax_position).alias("predicted_verdict"),
        *(
            expr(f"probabilities[{index}] AS p_{name}")
            for index, name in enumerate(VERDICTS)
        ),
    )
