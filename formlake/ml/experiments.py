"""Compare candidate classifiers with walk-forward validation to avoid temporal leakage."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    Classifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rank

from formlake.functions.times import utc_day
from formlake.ml import churn, verdicts
from formlake.ml.classifiers import fit_classifier, with_probabilities
from formlake.operators.evaluation import evaluate_scores
from formlake.operators.features import CHURN_HORIZON
from formlake.operators.joins import union_all
from formlake.session import truncate_lineage, run_together

FOLD_LENGTH = CHURN_HORIZON


@dataclass(frozen=True)
class Candidate:
    """A classification algorithm and its hyperparameters."""

    name: str
    algorithm: type[Classifier]
    settings: Mapping[str, float]


CANDIDATES = (
    Candidate("logistic_light", LogisticRegression, {"regParam": 0.01, "tol": 1e-4}),
    Candidate("logistic_heavy", LogisticRegression, {"regParam": 0.3, "tol": 1e-4}),
    Candidate(
        "forest", RandomForestClassifier, {"numTrees": 20, "maxDepth": 4, "seed": 1}
    ),
)


@dataclass(frozen=True)
class Task:
    """A binary classification task.

    Each example has features computed at its ``as_of`` date and a boolean ``label`` that becomes
    available ``delay`` later.
    """

    name: str
    examples: DataFrame
    features: Sequence[str]
    delay: timedelta

    def fit(self, candidate: Candidate, cutoff_date: date) -> PipelineModel:
        """Fit a candidate on the examples whose labels were available at the start of ``cutoff_date``."""
        training_examples = self.examples.filter(
            col("as_of") <= cutoff_date - self.delay
        )
        return fit_classifier(
            training_examples, self.features, candidate.algorithm(**candidate.settings)
        )


def fold_starts(end_date: date, num_folds: int) -> list[date]:
    """Return the start dates of consecutive validation folds ending at ``end_date``."""
    return [end_date - (num_folds - fold) * FOLD_LENGTH for fold in range(num_folds)]


def churn_task(
    submissions: DataFrame, start_dates: Sequence[date], num_cutoffs: int
) -> Task:
    """Build the churn task for all known respondents at each fold start and ``num_cutoffs`` earlier cutoffs."""
    snapshots = churn.respondents_at(
        submissions,
        [*churn.training_cutoffs(start_dates[0], num_cutoffs), *start_dates],
    )
    examples = churn.examples(submissions, snapshots).withColumnRenamed(
        "churned", "label"
    )
    return Task("churn", truncate_lineage(examples), churn.FEATURES, CHURN_HORIZON)


def verdict_tasks(review_examples: DataFrame) -> list[Task]:
    """Build the risk and readiness tasks, using outcome review verdicts as labels."""
    examples = truncate_lineage(
        verdicts.filter_decided_reviews(review_examples).withColumn(
            "as_of", utc_day("reviewed_at")
        )
    )

    def build_task(name: str, verdict: str) -> Task:
        labelled = examples.withColumn("label", col("verdict") == verdict)
        return Task(name, labelled, verdicts.FEATURES, timedelta(days=1))

    return [build_task("risk", "at_risk"), build_task("readiness", "ready")]


def compare_candidates(
    tasks: Sequence[Task],
    start_dates: Sequence[date],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Return hyperparameters and metrics for each task, candidate and non-empty fold.

    ``is_best`` marks the candidate with the lowest Brier score across all folds of a task. The Brier
    score reflects both discrimination and calibration, and is defined even for a single-class fold.
    """
    trials = (
        partial(_validate, *trial) for trial in product(tasks, candidates, start_dates)
    )
    scored = union_all(run_together(tasks[0].examples.sparkSession, *trials))
    metrics = evaluate_scores(
        scored, ["task", "candidate", "settings", "fold_start"], "score", "label"
    )
    by_candidate = Window.partitionBy("task", "candidate")
    squared_error = expr("sum(brier * predictions)")
    count = F.sum("predictions")
    rank_window = Window.partitionBy("task").orderBy("overall_brier", "candidate")
    return metrics.withColumn(
        "overall_brier", squared_error.over(by_candidate) / count.over(by_candidate)
    ).withColumn("is_best", rank().over(rank_window) == 1)


def _validate(task: Task, candidate: Candidate, start: date) -> DataFrame:
    """Score one validation fold with a model trained only on earlier data."""
    as_of = col("as_of")
    fold = task.examples.filter((as_of >= start) & (as_of < start + FOLD_LENGTH))
    settings = json.dumps(
        {"algorithm": candidate.algorithm.__name__, **candidate.settings}
    )
    return with_probabilities(task.fit(candidate, start), fold).select(
        lit(task.name).alias("task"),
        lit(candidate.name).alias("candidate"),
        lit(settings).alias("settings"),
        lit(start).alias("fold_start"),
        expr("probabilities[1] AS score"),
        "label",
    )
