"""Jobs for model training, inference, comparison and monitoring."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formlake.functions.columns import create_literal_df
from formlake.functions.times import start_of_day
from formlake.ml import churn, effects, experiments, feedback, segments, verdicts
from formlake.ml.classifiers import generate_model_version, save_model
from formlake.operators import evaluation, scoring
from formlake.operators.features import CHURN_HORIZON
from formlake.operators.joins import union_all
from formlake.plans.features import LABEL_CUTOFF
from formlake.session import truncate_lineage, run_together
from formlake.sources.datasets import (
    Source,
    read_answer_tables,
    read_table,
    read_tables,
)
from formlake.sources.lakehouse import Lakehouse

CHURN_PREDICTIONS = "ml.churn_predictions"
VERDICT_PREDICTIONS = "ml.verdict_predictions"
EXPERIMENTS = "ml.experiments"
FEEDBACK_CHECKS = "ml.feedback_checks"
FEEDBACK_SCORES = "ml.feedback_scores"

# Submissions are complete up to the start of this day, so later outcomes aren't known.
OUTCOMES_UNTIL = date(2026, 1, 1)


def predict_churn(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    cutoff: date = LABEL_CUTOFF,
    horizon: timedelta = CHURN_HORIZON,
    training_cutoffs: int = churn.TRAINING_CUTOFFS,
) -> DataFrame:
    """Train a churn model on data available as of the cutoff, and score every respondent seen by then.

    The training set contains all respondents at the last ``training_cutoffs`` cutoffs, 90 days apart.
    """
    lake = lake or Lakehouse.scratch(spark)
    submissions = read_table(spark, source, "submissions")
    training_dates = churn.training_cutoffs(cutoff, training_cutoffs, horizon)
    observation_points = churn.respondents_at(submissions, [cutoff, *training_dates])
    examples = truncate_lineage(
        churn.examples(submissions, observation_points, horizon)
    )
    model = churn.train(examples, training_dates)
    scored = churn.score(model, examples.filter(col("as_of") == cutoff))
    predictions = scored.select("respondent_id", "churn_probability", "churned")
    return _publish_model_and_predictions(
        lake,
        model,
        generate_model_version("churn", cutoff),
        predictions,
        CHURN_PREDICTIONS,
    )


def predict_review_verdict(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on outcome reviews before the cutoff, and predict the verdicts of all later reviews."""
    lake = lake or Lakehouse.scratch(spark)
    examples = truncate_lineage(_load_review_examples(spark, source))
    is_before_cutoff = col("reviewed_at") < start_of_day(cutoff)
    model = verdicts.train(examples.filter(is_before_cutoff))
    predictions = verdicts.score(model, examples.filter(~is_before_cutoff))
    return _publish_model_and_predictions(
        lake,
        model,
        generate_model_version("verdict", cutoff),
        predictions,
        VERDICT_PREDICTIONS,
    )


def segment_respondents(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster respondents into four segments by their maturity profiles across sections."""
    ratings = scoring.ratings(*read_answer_tables(spark, source))
    return segments.with_segments(segments.maturity_profiles(ratings))


def adjusted_maturity(spark: SparkSession, source: Source) -> DataFrame:
    """Adjust maturity scores to be comparable across respondents that answered different questionnaires."""
    return effects.adjusted_means(*read_answer_tables(spark, source))


def model_feedback(
    spark: SparkSession, source: Source, *, until: date = OUTCOMES_UNTIL
) -> DataFrame:
    """Evaluate served churn predictions against actual outcomes, per model version."""
    return evaluation.compute_confusion_metrics(
        _load_labelled_predictions(spark, source, until)
    )


def model_quality_trend(
    spark: SparkSession, source: Source, *, until: date = OUTCOMES_UNTIL
) -> DataFrame:
    """Monitor served churn models for degradation: ranking and calibration metrics per version and month."""
    return evaluation.compute_monthly_metrics(
        _load_labelled_predictions(spark, source, until)
    )


def compare_model_candidates(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    until: date = OUTCOMES_UNTIL,
    folds: int = 2,
    training_cutoffs: int = churn.TRAINING_CUTOFFS,
    candidates: Sequence[experiments.Candidate] = experiments.CANDIDATES,
) -> DataFrame:
    """Evaluate candidate churn, risk and readiness models on time-based folds, and record the results.

    The best candidate for each task is refit on all known labels and saved as ``<run>/<task>``,
    where ``run`` is the ID recorded in the experiments table. Churn is labelled at the start of
    each fold, and at ``training_cutoffs`` cutoffs, 90 days apart, before the first fold.
    """
    lake = lake or Lakehouse.scratch(spark)
    fold_starts = experiments.fold_starts(until, folds)
    churn_task, verdict_tasks = run_together(
        spark,
        lambda: experiments.churn_task(
            read_table(spark, source, "submissions"), fold_starts, training_cutoffs
        ),
        lambda: experiments.verdict_tasks(_load_review_examples(spark, source)),
    )
    tasks = {task.name: task for task in (churn_task, *verdict_tasks)}
    run_id = generate_model_version("comparison", until)
    results = experiments.compare_candidates(
        list(tasks.values()), fold_starts, candidates
    )
    stored_results = _append_version(lake, EXPERIMENTS, results, "run", run_id)

    def refit_and_save(task_name: str, candidate_name: str) -> None:
        candidate = next(c for c in candidates if c.name == candidate_name)
        save_model(
            lake, tasks[task_name].fit(candidate, until), f"{run_id}/{task_name}"
        )

    best_candidates = (
        stored_results.filter("is_best")
        .select("task", "candidate")
        .distinct()
        .collect()
    )
    run_together(spark, *(partial(refit_and_save, *row) for row in best_candidates))
    return stored_results


def retrain_on_feedback(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    until: date = OUTCOMES_UNTIL,
    training_cutoffs: int = churn.TRAINING_CUTOFFS,
    policy: feedback.RetrainingPolicy | None = None,
) -> DataFrame:
    """Run the feedback loop over all served predictions, and return each check's decision.

    Promoted models are saved and rescore all respondents at every check where they remain the champion.
    Challengers are trained on all respondents at ``training_cutoffs`` cutoffs, 90 days apart.
    """
    lake = lake or Lakehouse.scratch(spark)
    loop = feedback.FeedbackLoop(
        *read_tables(spark, source, "served_predictions", "submissions"),
        scoring.ratings(*read_answer_tables(spark, source)),
        until,
        training_cutoffs,
    )
    checks = list(loop.checks(policy or feedback.RetrainingPolicy()))
    for check in checks:
        if check.promoted:
            save_model(lake, check.winner.model, check.winner.version)
    if scores := [loop.rescore(check) for check in checks if check.winner.model]:
        lake.table(FEEDBACK_SCORES, ["as_of"]).replace_partitions(union_all(scores))
    check_log = create_literal_df(
        spark, [check.record() for check in checks], feedback.CHECK_SCHEMA
    )
    return _append_version(
        lake,
        FEEDBACK_CHECKS,
        check_log,
        "run",
        generate_model_version("feedback", until),
    )


def _load_review_examples(spark: SparkSession, source: Source) -> DataFrame:
    reviews = read_table(spark, source, "outcome_reviews")
    return verdicts.examples(reviews, *read_answer_tables(spark, source))


def _load_labelled_predictions(
    spark: SparkSession, source: Source, until: date
) -> DataFrame:
    tables = read_tables(spark, source, "served_predictions", "submissions")
    return evaluation.judged_predictions(*tables, as_of=until)


def _publish_model_and_predictions(
    lake: Lakehouse,
    model: PipelineModel,
    version: str,
    predictions: DataFrame,
    table_name: str,
) -> DataFrame:
    """Save a model, append its predictions under the model version, and return the stored rows."""
    save_model(lake, model, version)
    return _append_version(lake, table_name, predictions, "model_version", version)


def _append_version(
    lake: Lakehouse, table_name: str, df: DataFrame, version_column: str, version: str
) -> DataFrame:
    stored = (
        lake.table(table_name, [version_column])
        .append(df.withColumn(version_column, lit(version)))
        .read()
    )
    return stored.filter(col(version_column) == version).drop(version_column)
