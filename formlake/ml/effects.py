"""Estimate respondent effects, controlling for the difficulty of the questions they were asked.

The model is ``rating = mean + respondent effect + question effect``, fitted by ridge regression.
Given the question effects, each respondent's effect has a closed form. Substituting it leaves a
linear system with one unknown per question, solved by the conjugate gradient method. Each iteration
is one pass over the respondents and collects only one value per question to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, expr, get, lit, struct

from formlake.functions.columns import typed_literal
from formlake.operators.scoring import filter_rating_questions, ratings
from formlake.session import truncate_lineage

RIDGE_PENALTY = 5.0
# The solver has converged when refitting any single question effect would change it by at most this.
TOLERANCE = 1e-10
MAX_STEPS = 1_000


def adjusted_means(
    submissions: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Return each respondent's raw mean rating and their mean adjusted for question difficulty."""
    indexed_questions = (
        filter_rating_questions(questions)
        .agg(expr("sort_array(collect_list(question_id)) AS ids"))
        .selectExpr("posexplode(ids) AS (question, question_id)")
    )
    respondents = truncate_lineage(
        ratings(submissions, responses, questions)
        .join(indexed_questions, "question_id")
        .groupBy("respondent_id", "question")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .groupBy("respondent_id")
        .agg(
            F.sum("n").alias("ratings"),
            F.sum("total").alias("rating_sum"),
            collect_list(struct("question", "n", "total")).alias("cells"),
        )
        .withColumn("weight", col("ratings") + float(penalty))
    )
    mean, question_effects = _fit_questions(respondents, penalty)
    residual_sum = expr(f"rating_sum - {mean!r}D * ratings") - _sum_over_ratings(
        question_effects
    )
    return respondents.select(
        "respondent_id",
        "ratings",
        expr("rating_sum / ratings AS raw_mean"),
        (residual_sum / col("weight") + mean).alias("adjusted_mean"),
    )


def _fit_questions(respondents: DataFrame, penalty: float) -> tuple[float, np.ndarray]:
    """Return the global mean rating and the fitted question effects, ordered by question index."""
    count, total, diagonal_correction, respondent_total, respondent_count = (
        _sums_per_question(
            respondents,
            "n",
            "total",
            "n / weight * n",
            "n / weight * rating_sum",
            "n / weight * ratings",
        )
    )
    if not count.any():
        return 0.0, count
    mean = float(total.sum() / count.sum())

    def matvec(effects: np.ndarray) -> np.ndarray:
        with_effect_sums = respondents.withColumn(
            "absorbed", _sum_over_ratings(effects)
        )
        (absorbed,) = _sums_per_question(with_effect_sums, "n / weight * absorbed")
        return (count + penalty) * effects - absorbed

    rhs = (total - respondent_total) - mean * (count - respondent_count)
    return mean, _conjugate_gradients(
        matvec, rhs, diagonal=count + penalty - diagonal_correction
    )


def _sum_over_ratings(question_values: np.ndarray) -> Column:
    """Sum per-question values over all of a respondent's ratings."""
    values = typed_literal(question_values.tolist(), "array<double>")
    return aggregate(
        "cells", lit(0.0), lambda acc, cell: acc + cell.n * get(values, cell.question)
    )


def _sums_per_question(respondents: DataFrame, *expressions: str) -> np.ndarray:
    """Sum each expression over the respondents' ``cells`` by question, returning one vector per expression."""
    rows = (
        respondents.selectExpr("*", "inline(cells)")
        .groupBy("question")
        .agg(*(expr(f"sum({expression})") for expression in expressions))
        .collect()
    )
    sums = np.zeros(
        (len(expressions), max((row.question for row in rows), default=-1) + 1)
    )
    for question, *values in rows:
        sums[:, question] = values
    return sums


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    for _ in range(MAX_STEPS):
        if np.abs(preconditioned).max() <= TOLERANCE:
            return solution
        rho = residual @ preconditioned
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = residual / diagonal
        direction = preconditioned + (residual @ preconditioned) / rho * direction
    raise RuntimeError(
        f"The question effects didn't converge within {MAX_STEPS} steps."
    )
