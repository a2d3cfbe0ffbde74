"""Join stored responses to their questions and compute statistics on answer values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, posexplode

from formlake.functions.answers import closed_answer_values, selected_options
from formlake.functions.times import start_of_day
from formlake.operators.marts import QUESTION_KEYS

CLOSED_TYPES = ("rating", "single_select", "boolean", "multi_select")

# Added to every bucket count in both periods, so the stability index stays finite for empty buckets.
DRIFT_SMOOTHING = 0.5


def filter_known_question_keys(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the responses whose ``question_key`` appears in ``questions``, regardless of template.

    Applying this before the join with submissions reduces the shuffle size and caps the responses
    per submission at the number of questions.
    """
    return responses.join(questions.select("question_key"), "question_key", "left_semi")


def join_answers(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Inner join responses to their submissions and questions."""
    return (
        filter_known_question_keys(responses, questions)
        .join(submissions, "submission_id")
        .join(questions, list(QUESTION_KEYS))
    )


def value_distribution(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count responses per closed question and value, with their share of responses that have any value."""
    closed_questions = questions.filter(col("question_type").isin(*CLOSED_TYPES))
    values = join_answers(submissions, responses, closed_questions).select(
        *QUESTION_KEYS,
        "question_type",
        posexplode(closed_answer_values()).alias("place", "answer_value"),
    )
    # Also count each response's first value under a null key to get the total per question.
    # Filtering on an aggregate, ``valued``, lets both sides of the join reuse one shuffle.
    counts = (
        values.withColumn(
            "answer_value",
            expr(
                "explode(if(place = 0, array(answer_value, NULL), array(answer_value)))"
            ),
        )
        .groupBy(*QUESTION_KEYS, "question_type", "answer_value")
        .agg(count("*").alias("response_count"), count("answer_value").alias("valued"))
    )
    totals = counts.filter("valued = 0").selectExpr(
        *QUESTION_KEYS, "response_count AS total"
    )
    return (
        counts.filter("valued > 0")
        .join(totals, list(QUESTION_KEYS))
        .selectExpr(
            *QUESTION_KEYS,
            "answer_value",
            "question_type",
            "response_count",
            "response_count / total AS share",
        )
    )


def selection_entropy(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute the Shannon entropy, in bits, of the selected options for each multi-select question."""
    multi_selects = questions.filter("question_type = 'multi_select'")
    option_counts = (
        join_answers(submissions, responses, multi_selects)
        .select(*QUESTION_KEYS, explode(selected_options()).alias("option"))
        .groupBy(*QUESTION_KEYS, "option")
        .agg(count("*").alias("n"))
    )
    # -sum(p log p) with p = n / N equals log N - sum(n log n) / N, which avoids a second pass.
    entropy_expr = "if(count(*) = 1, 0, log2(sum(n)) - sum(n * log2(n)) / sum(n))"
    question_stats = option_counts.groupBy(*QUESTION_KEYS).agg(
        F.sum("n").alias("picks"),
        count("*").alias("distinct_options"),
        expr(entropy_expr).alias("entropy_bits"),
    )
    return (
        multi_selects.select(*QUESTION_KEYS)
        .join(question_stats, list(QUESTION_KEYS), "left")
        .fillna(0, ["picks", "distinct_options"])
    )


def drift_tracked_values(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the rating and single-select values monitored for drift, with their ``submitted_at``."""
    tracked_questions = questions.filter("question_type IN ('rating', 'single_select')")
    value_expr = "if(question_type = 'rating', string(answer_numeric), answer_text) AS answer_value"
    return (
        join_answers(submissions, responses, tracked_questions)
        .selectExpr(*QUESTION_KEYS, "submitted_at", value_expr)
        .filter("answer_value IS NOT NULL")
    )


def compute_drift(
    submissions: DataFrame, responses: DataFrame, questions: DataFrame, split_date: date
) -> DataFrame:
    """Compute each question's PSI, comparing values from ``split_date`` onwards with earlier ones."""
    is_current = col("submitted_at") >= start_of_day(split_date)
    buckets = (
        drift_tracked_values(submissions, responses, questions)
        .groupBy(*QUESTION_KEYS, "answer_value")
        .agg(
            count_if(~is_current).alias("baseline"),
            count_if(is_current).alias("current"),
        )
    )
    return population_stability_index(buckets, QUESTION_KEYS)


def population_stability_index(buckets: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute the population stability index (PSI) per key from ``baseline`` and ``current`` bucket counts.

    With smoothed counts b and c and their totals B and C, the sum of (b/B - c/C) ln((b/B) / (c/C))
    equals sum(b ln(b/c)) / B - sum(c ln(b/c)) / C, which needs only one aggregation.
    """
    smoothed = buckets.selectExpr(
        "*", f"baseline + {DRIFT_SMOOTHING}D AS b", f"current + {DRIFT_SMOOTHING}D AS c"
    )
    psi_expr = "greatest(0, sum(b * ln(b / c)) / sum(b) - sum(c * ln(b / c)) / sum(c))"
    return smoothed.groupBy(*keys).agg(
        F.sum("baseline").alias("baseline_count"),
        F.sum("current").alias("current_count"),
        count("*").alias("buckets"),
        expr(f"if(sum(baseline) > 0 AND sum(current) > 0, {psi_expr}, NULL) AS psi"),
    )
