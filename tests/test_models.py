"""Test models against held-out outcomes and exact solutions, and check for temporal data leakage."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from formlake import read_table
from formlake.ml import churn, feedback, verdicts
from formlake.ml.classifiers import load_model
from formlake.plans import models
from tests.support import rules
from tests.support.compare import (
    assert_schema,
    assert_rows_equal,
    group_rows,
    mean,
    collect_rows,
)
from tests.support.dataset import DataFolder, parse_utc

CHURN_CUTOFF = parse_utc("2025-10-01")
VERDICT_CUTOFF = parse_utc("2025-07-01")


@pytest.fixture
def small(samples):
    return DataFolder(samples / "sf0.01")


@pytest.fixture
def large(samples):
    return DataFolder(samples / "sf0.1")


def auc(rows, score_col, label_col):
    scores = np.array([row[score_col] for row in rows])
    is_positive = np.array([row[label_col] for row in rows])
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def test_every_known_respondent_gets_a_churn_probability(spark, data):
    result = models.predict_churn(spark, data.path)
    assert_schema(
        result, "respondent_id string, churn_probability double, churned boolean"
    )
    window_end = CHURN_CUTOFF + timedelta(days=90)
    expected = [
        (
            *key,
            not any(
                CHURN_CUTOFF <= row.submitted_at < window_end for row in submissions
            ),
        )
        for key, submissions in group_rows(data["submissions"], "respondent_id").items()
        if any(row.submitted_at < CHURN_CUTOFF for row in submissions)
    ]
    assert_rows_equal(result.drop("churn_probability"), expected)
    assert all(0 <= row.churn_probability <= 1 for row in collect_rows(result))


def test_churn_auc_calibration_and_saved_model_parity(spark, large, lake):
    result = models.predict_churn(spark, large.path, lake=lake)
    rows = collect_rows(result)
    assert auc(rows, "churn_probability", "churned") >= 0.84
    assert mean(r.churn_probability for r in rows) == pytest.approx(
        mean(r.churned for r in rows), abs=0.05
    )

    model = load_model(
        lake, lake.table(models.CHURN_PREDICTIONS).read().first().model_version
    )
    submissions = read_table(spark, large.path, "submissions")
    examples = churn.examples(
        submissions, churn.respondents_at(submissions, [CHURN_CUTOFF.date()])
    )
    assert_rows_equal(churn.score(model, examples).select(*result.columns), rows)


def test_post_cutoff_submissions_do_not_change_churn_probabilities(
    spark, small, tmp_path
):
    pre_cutoff = [
        row for row in small["submissions"] if row.submitted_at < CHURN_CUTOFF
    ]
    assert_rows_equal(
        models.predict_churn(
            spark, DataFolder.create(tmp_path, submissions=pre_cutoff).path
        ).drop("churned"),
        models.predict_churn(spark, small.path).drop("churned"),
    )


@pytest.mark.parametrize(
    "day", ["2024-01-01", "2025-09-30"], ids=["one class", "no training rows"]
)
def test_churn_is_predicted_from_a_single_submission(spark, tmp_path, day):
    dataset = DataFolder.create(
        tmp_path, submissions=[{"respondent_id": "a", "submitted_at": parse_utc(day)}]
    )
    (row,) = collect_rows(models.predict_churn(spark, dataset.path))
    assert row.churned and 0.5 <= row.churn_probability <= 1


def test_every_post_cutoff_review_gets_a_predicted_verdict(spark, data):
    result = models.predict_review_verdict(spark, data.path)
    assert_schema(
        result,
        """review_id bigint, respondent_id string, verdict string, predicted_verdict string,
        p_ready double, p_developing double, p_at_risk double""",
    )
    review_cols = result.columns[:3]
    holdout_reviews = [
        row for row in data["outcome_reviews"] if row.reviewed_at >= VERDICT_CUTOFF
    ]
    assert_rows_equal(
        result.select(*review_cols), [row.pick(*review_cols) for row in holdout_reviews]
    )
    for row in collect_rows(result):
        probabilities = row.pick(*result.columns[4:])
        assert sum(probabilities) == pytest.approx(1, abs=1e-9)
        assert row[f"p_{row.predicted_verdict}"] == max(probabilities)


def test_verdict_accuracy_exceeds_majority_class_baseline(spark, large):
    rows = collect_rows(
        verdicts.filter_decided_reviews(
            models.predict_review_verdict(spark, large.path)
        )
    )
    baseline_accuracy = max(Counter(row.verdict for row in rows).values()) / len(rows)
    assert (
        mean(row.verdict == row.predicted_verdict for row in rows)
        >= baseline_accuracy + 0.12
    )


def test_churn_and_verdict_models_separate_classes_on_a_small_sample(spark, small):
    assert (
        auc(
            collect_rows(models.predict_churn(spark, small.path)),
            "churn_probability",
            "churned",
        )
        >= 0.8
    )
    reviews = group_rows(
        collect_rows(models.predict_review_verdict(spark, small.path)),
        lambda row: row.verdict,
    )
    assert (
        mean(r.p_ready for r in reviews["ready"])
        > mean(r.p_ready for r in reviews["at_risk"]) + 0.1
    )


def test_future_verdicts_and_submissions_do_not_leak_into_predictions(
    spark, small, tmp_path
):
    window_end = parse_utc("2025-10-01")
    modified_dataset = DataFolder.create(
        tmp_path,
        questions=small["questions"],
        responses=small["responses"],
        submissions=[
            row for row in small["submissions"] if row.submitted_at <= window_end
        ],
        outcome_reviews=[
            row if row.reviewed_at < VERDICT_CUTOFF else row | {"verdict": "at_risk"}
            for row in small["outcome_reviews"]
            if row.reviewed_at <= window_end
        ],
    )
    modified_df = models.predict_review_verdict(spark, modified_dataset.path).drop(
        "verdict"
    )
    original_df = models.predict_review_verdict(spark, small.path).drop("verdict")
    assert modified_df.count() > 0
    assert_rows_equal(
        modified_df, original_df.join(modified_df, "review_id", "left_semi")
    )


def test_maturity_profiles(spark, data):
    ratings = rules.ratings(data)
    section_ratings = group_rows(
        ratings, lambda row: (row.respondent_id, row.question.section_key)
    )
    means = {
        key: mean(row.answer_numeric for row in group)
        for key, group in section_ratings.items()
    }
    sections = sorted({section for _, section in means})
    section_means = {
        s: mean(value for key, value in means.items() if key[1] == s) for s in sections
    }
    expected = [
        (
            respondent,
            len(group),
            *(means.get((respondent, s), section_means[s]) for s in sections),
        )
        for (respondent,), group in group_rows(ratings, "respondent_id").items()
    ]
    result = models.segment_respondents(spark, data.path)
    assert_schema(
        result,
        "respondent_id string, ratings bigint, profile array<double>, segment int",
    )
    rows = collect_rows(result)
    assert_rows_equal(
        [(row.respondent_id, row.ratings, *row.profile) for row in rows], expected
    )
    assert {row.segment for row in rows} <= {0, 1, 2, 3}


@pytest.mark.parametrize("size", ["small", "large"])
def test_segments_are_compact_and_ordered_by_centroid_mean(spark, request, size):
    rows = collect_rows(
        models.segment_respondents(spark, request.getfixturevalue(size).path)
    )
    profiles = np.array([r.profile for r in rows])
    segments = np.array([r.segment for r in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.55 * total_sum_of_squares
    assert list(centroids.mean(axis=1)) == sorted(centroids.mean(axis=1))


def test_identical_profiles_share_a_segment(spark, tmp_path):
    question = {
        "template_id": "t",
        "question_key": "k",
        "section_key": "s",
        "question_type": "rating",
    }
    dataset = DataFolder.create(
        tmp_path,
        questions=[question],
        submissions=[
            {"submission_id": name, "respondent_id": name, "template_id": "t"}
            for name in "ab"
        ],
        responses=[
            {"submission_id": name, "question_key": "k", "answer_numeric": 3}
            for name in "ab"
        ],
    )
    assert_rows_equal(
        models.segment_respondents(spark, dataset.path),
        [(n, 1, [3.0], 0) for n in "ab"],
    )


def test_adjusted_maturity_is_the_exact_ridge_solution(spark, data):
    ratings = rules.ratings(data)
    effects = [
        (("r", row.respondent_id), ("q", row.question.question_id)) for row in ratings
    ]
    effect_index = {
        effect: i
        for i, effect in enumerate({effect for pair in effects for effect in pair})
    }
    global_mean = mean(row.answer_numeric for row in ratings)
    normal_matrix = 5 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for rating, pair in zip(ratings, effects, strict=True):
        indices = [effect_index[effect] for effect in pair]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating.answer_numeric - global_mean
    solution = np.linalg.solve(normal_matrix, rhs)
    expected = [
        (
            name,
            len(group),
            mean(row.answer_numeric for row in group),
            global_mean + solution[effect_index["r", name]],
        )
        for (name,), group in group_rows(ratings, "respondent_id").items()
    ]
    assert_rows_equal(
        models.adjusted_maturity(spark, data.path),
        expected,
        "respondent_id string, ratings bigint, raw_mean double, adjusted_mean double",
    )


def test_best_candidate_per_task_is_recorded_and_saved(spark, large, lake):
    rows = collect_rows(models.compare_model_candidates(spark, large.path, lake=lake))
    assert len(group_rows(rows, "task candidate fold_start")) == len(rows) == 3 * 3 * 2
    run_id = lake.table(models.EXPERIMENTS).read().first().run
    for (task,), trials in group_rows(rows, "task").items():
        best_trials = [trial for trial in trials if trial.is_best]
        assert len({trial.candidate for trial in best_trials}) == 1
        assert best_trials[0].overall_brier == min(
            trial.overall_brier for trial in trials
        )
        assert all(trial.auc >= 0.8 for trial in best_trials)
        assert all(
            trial.brier < trial.positive_rate * (1 - trial.positive_rate)
            for trial in best_trials
        )
        assert (
            type(load_model(lake, f"{run_id}/{task}").stages[-1]).__name__[:12]
            in best_trials[0].settings
        )


def count_evaluable_predictions(data):
    scored = [row for row in data["served_predictions"] if row.churn_score is not None]
    return len(
        {
            p.prediction_id
            for p in scored
            if 0 <= p.churn_score <= 1 and p.predicted_at <= parse_utc("2025-10-03")
        }
    )


def test_feedback_loop_replaces_an_underperforming_champion(spark, large, lake):
    checks = collect_rows(
        models.retrain_on_feedback(spark, large.path, lake=lake).orderBy("checked_on")
    )
    first_promotion, next_check = next(
        pair for pair in pairwise(checks) if pair[0].promoted
    )
    assert first_promotion.pick("champion", "retrain_reason") == (
        "served",
        "low_quality",
    )
    assert first_promotion.challenger_auc > first_promotion.champion_auc + 0.05
    assert next_check.champion == first_promotion.challenger
    assert sum(
        check.judged_predictions for check in checks
    ) == count_evaluable_predictions(large)
    scores_by_date = group_rows(
        collect_rows(lake.table(models.FEEDBACK_SCORES).read()), "as_of"
    )
    known_respondents = {
        row.respondent_id
        for row in large["submissions"]
        if row.submitted_at.year < 2026
    }
    assert sorted(
        row.respondent_id for row in scores_by_date[(date(2026, 1, 1),)]
    ) == sorted(known_respondents)


def test_challenger_below_min_brier_gain_is_not_promoted(spark, small, lake):
    policy = feedback.RetrainingPolicy(min_auc=1, min_brier_gain=1)
    checks = collect_rows(
        models.retrain_on_feedback(spark, small.path, lake=lake, policy=policy).orderBy(
            "checked_on"
        )
    )
    assert checks[-1].challenger and not any(check.promoted for check in checks)
    assert not lake.table(models.FEEDBACK_SCORES).exists()


@pytest.mark.parametrize(
    ("now", "psi", "reason"),
    [
        (feedback.ModelMetrics(100, 0.9, 0.1), 0.0, None),
        (feedback.ModelMetrics(100, 0.7, 0.1), 0.0, "low_quality"),
        (feedback.ModelMetrics(100, 0.85, 0.1), 0.0, "quality_fell"),
        (feedback.ModelMetrics(100, 0.9, 0.1), 0.5, "answer_drift"),
        (feedback.ModelMetrics(3, 0.5, 0.1), 0.5, None),
        (feedback.ModelMetrics(), None, None),
    ],
)
def test_retrain_reason(now, psi, reason):
    assert (
        feedback.RetrainingPolicy().retrain_reason(
            now, feedback.ModelMetrics(100, 0.9, 0.1), psi
        )
        == reason
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_experiments_and_feedback_handle_edge_case_and_empty_tables(
    spark, request, tables
):
    dataset = request.getfixturevalue(tables)
    checks = collect_rows(models.retrain_on_feedback(spark, dataset.path))
    assert max(check.checked_on for check in checks) == models.OUTCOMES_UNTIL
    assert sum(
        check.judged_predictions for check in checks
    ) == count_evaluable_predictions(dataset)
    assert all(
        0 <= row.brier <= 1
        for row in collect_rows(models.compare_model_candidates(spark, dataset.path))
    )
