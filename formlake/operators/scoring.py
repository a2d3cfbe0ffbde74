"""Rating extraction and derived metrics: scores, section maturity, peer ranks and KPIs.

A rating is a numeric answer within the rating scale to a rating question of the submission's template.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, count_distinct, expr, struct

from formlake.functions.answers import is_valid_rating
from formlake.functions.times import utc_month
from formlake.operators.answers import join_answers, filter_known_question_keys
from formlake.operators.marts import QUESTION_KEYS
from formlake.operators.ordering import get_top_row_per_key

SECTION_KEYS = ("template_id", "section_key")
SUBMISSION_COLUMNS = ("submission_id", "template_id", "respondent_id", "submitted_at")


def filter_rating_questions(questions: DataFrame) -> DataFrame:
    """Return the questions of type ``rating``."""
    return questions.filter("question_type = 'rating'")


def ratings(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return one row per valid ``rating``, joined to its submission and question."""
    rating_answers = join_answers(
        submissions,
        responses.filter(is_valid_rating()),
        filter_rating_questions(questions),
    )
    return rating_answers.withColumnRenamed("answer_numeric", "rating")


def collect_submission_ratings(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Collect a ``ratings`` array for each submission that has any, with at most one per question."""
    ratings_agg = collect_list(struct("question_key", "rating")).alias("ratings")
    return (
        ratings(submissions, responses, questions)
        .groupBy(*SUBMISSION_COLUMNS)
        .agg(ratings_agg)
    )


def with_rating_totals(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    *extra_columns: str
) -> DataFrame:
    """Return every submission with its ``ratings`` count and ``rating_sum`` (null if it has no ratings).

    The aggregation reuses the partitioning of the join, so each table is shuffled once.
    """
    rating_questions = filter_rating_questions(questions).selectExpr(
        *QUESTION_KEYS, "true AS is_rating"
    )
    return (
        submissions.join(
            filter_known_question_keys(
                responses.filter(is_valid_rating()), rating_questions
            ),
            "submission_id",
            "left",
        )
        .join(rating_questions, list(QUESTION_KEYS), "left")
        .groupBy(*SUBMISSION_COLUMNS, *extra_columns)
        .agg(
            count("is_rating").alias("ratings"),
            expr("sum(if(is_rating, answer_numeric, NULL)) AS rating_sum"),
        )
    )


def build_mean_rating_expr() -> Column:
    """Build an aggregate that computes the mean from rating totals, weighting every rating equally."""
    return expr("try_divide(sum(rating_sum), sum(ratings))")


def compute_submission_scores(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    score_expr: Column | None = None,
) -> DataFrame:
    """Score every submission by its mean rating. Submissions without ratings score null, not 0.

    If given, ``score_expr`` is averaged instead of the ratings. It is an expression over response
    and question columns that evaluates to null for answers to exclude.
    """
    if score_expr is None:
        return with_rating_totals(submissions, responses, questions).selectExpr(
            *SUBMISSION_COLUMNS,
            "ratings AS scored_answers",
            "try_divide(rating_sum, ratings) AS score",
        )
    scores = (
        join_answers(submissions, responses, questions)
        .groupBy("submission_id")
        .agg(
            count(score_expr).alias("scored_answers"),
            avg(score_expr.cast("double")).alias("score"),
        )
    )
    return (
        submissions.select(*SUBMISSION_COLUMNS)
        .join(scores, "submission_id", "left")
        .fillna(0, "scored_answers")
    )


def compute_section_maturity(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute the mean rating of every section that has a rating question."""
    section_stats = (
        ratings(submissions, responses, questions)
        .groupBy("submission_id", *SECTION_KEYS)
        .agg(count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
        .groupBy(*SECTION_KEYS)
        .agg(
            F.sum("ratings").alias("ratings"),
            count("*").alias("submissions"),
            build_mean_rating_expr().alias("avg_maturity"),
        )
    )
    sections = filter_rating_questions(questions).select(*SECTION_KEYS).distinct()
    return sections.join(section_stats, list(SECTION_KEYS), "left").fillna(
        0, ["ratings", "submissions"]
    )


def rank_section_scores(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Rank the section scores of each respondent's latest submission against peers on the same template.

    Ranks are derived from a histogram of the scores. Means of a few small integers have low
    cardinality, so window partitions stay small however many peers a section has.
    """
    latest_submissions = get_top_row_per_key(
        submissions.select(*SUBMISSION_COLUMNS),
        ["template_id", "respondent_id"],
        ["submitted_at", "submission_id"],
    )
    scores = (
        ratings(latest_submissions, responses, questions)
        .groupBy("submission_id", *SECTION_KEYS, "respondent_id")
        .agg(avg("rating").alias("section_score"))
    )
    section_window = Window.partitionBy(*SECTION_KEYS)
    histogram = (
        scores.groupBy(*SECTION_KEYS, "section_score")
        .count()
        .withColumn(
            "at_or_below", F.sum("count").over(section_window.orderBy("section_score"))
        )
        .withColumn("peers", F.sum("count").over(section_window))
    )
    return scores.join(histogram, [*SECTION_KEYS, "section_score"]).selectExpr(
        *SECTION_KEYS,
        "respondent_id",
        "submission_id",
        "section_score",
        "peers",
        "peers - at_or_below + 1 AS peer_rank",
        "at_or_below / peers AS percentile",
    )


def build_kpi_cube(
    templates: DataFrame,
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
) -> DataFrame:
    """Build a cube of submission KPIs by template name, channel and month; a null dimension means all.

    Submissions are pre-aggregated per respondent to reduce the number of rows the cube expands.
    """
    dimensions = ("template_name", "channel", "month_start")
    return (
        with_rating_totals(submissions, responses, questions, "channel")
        .join(
            templates.selectExpr("template_id", "name AS template_name"), "template_id"
        )
        .withColumn("month_start", utc_month("submitted_at"))
        .groupBy(*dimensions, "respondent_id")
        .agg(
            count("*").alias("submissions"),
            *(F.sum(name).alias(name) for name in ("ratings", "rating_sum")),
        )
        .cube(*dimensions)
        .agg(
            F.sum("submissions").alias("submissions"),
            count_distinct("respondent_id").alias("respondents"),
            F.sum("ratings").alias("ratings"),
            build_mean_rating_expr().alias("avg_rating"),
        )
    )
