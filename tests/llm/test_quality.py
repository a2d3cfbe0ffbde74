"""Tests for the quality rule ensemble and its underlying learners."""

import numpy as np
import pytest

from formlake.llm.learning import fit_boosted_trees, fit_lasso_logistic, sigmoid
from formlake.llm.quality import (
    Rule,
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
)
from formlake.llm.statistics import with_statistics
from tests.llm.corpora import (
    collect_by_key,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], trees=20, depth=3, rate=0.3
    )
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (4000, 30))
    labels = (
        rng.random(4000) < sigmoid(3.0 * features[:, 0] - 2 * features[:, 1])
    ).astype(int)
    intercept, weights = fit_lasso_logistic(
        features, labels, penalty=0.01, tolerance=1e-6
    )
    gradient = (
        features.T @ (labels - sigmoid(intercept + features @ weights)) / len(features)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0.01, -0.01], abs=1e-5)
    assert np.abs(gradient[2:]).max() <= 0.01


def test_text_statistics_match_hand_computed_values(spark):
    statistics_df = with_statistics(
        create_documents_df(spark, [(1, "Ab 12 ab!\nAb 12 ab!\n\n$É."), (2, None)])
    )
    actual = collect_by_key(
        statistics_df.select("row.doc_id", "statistics"), "statistics"
    )
    assert tuple(actual[1][0]) == pytest.approx(
        (7, 24 / 7, 7 / 3, 3 / 24, 4 / 24, 1 / 24, 2 / 7, 1 / 7, 3 / 7, 1 / 3)
    )
    assert set(actual[2][0]) == {0}


def test_rules_compile_to_shuffle_free_plan_that_computes_statistics_once(spark):
    rules = (
        Rule(-3.0, (("capital_share", True, 0.5), ("words", False, 2.0))),
        Rule(0.5, (("words", True, 2.0),)),
    )
    model = RuleEnsemble(1.0, rules)
    docs = create_documents_df(
        spark, [(1, "BUY NOW"), (2, "BUY IT NOW"), (3, None), (None, "")]
    )
    scores = {
        key: score
        for key, (score,) in collect_by_key(score_quality(docs, model), "score").items()
    }
    assert scores == pytest.approx(
        {1: sigmoid(-2), 2: sigmoid(1.5), 3: sigmoid(1), None: sigmoid(1)}
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and set(
        collect_by_key(filtered_df, "score").items()
    ) == {(k, ("mine",)) for k in (2, 3, None)}
    assert get_physical_plan(filtered_df).count(
        "{Lu}"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_sparse_ensemble_detects_held_out_low_quality_texts(spark):
    # Synthetic texts, deliberately corrupted for this test.
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " ## "),
        2: lambda text: f"{text[:20]}\n" * 9,
    }
    texts = [
        (key, corruptions.get(key % 9, str)(generate_text(key, 20 + key % 50)))
        for key in range(900)
    ]
    edge_case_labels = [(None, 1), (7, None), (8, 0), (9, 0), (9000, 1)]
    labels_df = spark.createDataFrame(
        [(key, int(key % 9 > 2)) for key in range(600)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    docs = create_documents_df(
        spark,
        [*texts, texts[0], (906, generate_text("long", 100_000, vocabulary=10**5))],
    )
    model = fit_rule_ensemble(docs, labels_df, max_training_rows=400)
    assert 0 < len(model.rules) <= 20
    held_out_rows = score_quality(docs, model).filter("doc_id >= 600").collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 9 > 2) for row in held_out_rows])
        >= 0.98
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_rule_ensemble(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score, score]
    )
