"""Tests for incremental scoring and for author-defined scoring rules, using hand-calculated results."""

import json

import pytest
from pyspark.sql.functions import expr

from formlake import read_table
from formlake.plans import scoring
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import DataFolder, make_rows

# Maps each question key to (section, question type, answer in the single test submission).
FORM = {
    "level": ("people", "rating", {"answer_numeric": 4}),
    "cleared": ("people", "rating", {"answer_numeric": 0}),
    "accidents": ("safety", "number", {"answer_numeric": 30}),
    "rhythm": ("safety", "single_select", {"answer_text": "Yearly"}),
    "owner": ("people", "boolean", {"answer_json": '{"value": false}'}),
    "aids": ("tools", "multi_select", {"answer_json": '{"value": ["a", "b", "b"]}'}),
}
BANDS = [{"label": "high", "from": 75}, {"label": "low", "from": 10}]


def create_scoring_dataset(folder, rules):
    return DataFolder.create(
        folder,
        templates=[
            {"template_id": "t", "definition_json": json.dumps({"scoring": rules})}
        ],
        questions=[
            {
                "template_id": "t",
                "question_key": key,
                "section_key": section,
                "question_type": question_type,
            }
            for key, (section, question_type, _) in FORM.items()
        ],
        submissions=[{"submission_id": "s", "template_id": "t"}],
        responses=[
            {"submission_id": "s", "question_key": key, **FORM[key][2]} for key in FORM
        ],
    )


def make_rule_set(*rules, **settings):
    return {"rules": rules, "bands": BANDS, **settings}


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (None, ("default", 1, 75, None)),
        (make_rule_set({"question_type": "rating"}), ("template", 1, 75, "high")),
        (
            make_rule_set({"question_type": "rating"}, blanks_score_zero=True),
            ("template", 1, 37.5, "low"),
        ),
        (
            make_rule_set({"question_key": "accidents", "worst": 40, "best": 0}),
            ("template", 1, 25, "low"),
        ),
        (
            make_rule_set({"question_key": "accidents", "worst": 10, "best": 0}),
            ("template", 1, 0, None),
        ),
        (
            make_rule_set({"section_key": "tools", "points": {"a": 0.25, "b": 0.5}}),
            ("template", 1, 75, "high"),
        ),
        (
            make_rule_set({"section_key": "tools", "points": {"a": 1, "b": 1}}),
            ("template", 1, 100, "high"),
        ),
        (
            make_rule_set(
                {"question_key": "level", "weight": 2},
                {"points": {"Yearly": 0.5, "true": 1}},
            ),
            ("template", 4, 40, "low"),
        ),
        (make_rule_set({"question_key": "unasked"}), ("template", 0, None, None)),
        (make_rule_set({"weight": "heavy"}), ("invalid", 1, 75, None)),
        (make_rule_set({"weight": -1}), ("invalid", 1, 75, None)),
        (make_rule_set({"worst": 5}), ("invalid", 1, 75, None)),
        ("by feel", ("invalid", 1, 75, None)),
    ],
)
def test_template_rules_produce_expected_scores(spark, tmp_path, rules, expected):
    events_df = scoring.weighted_template_scores(
        spark, create_scoring_dataset(tmp_path, rules).path
    )
    assert_rows_equal(
        events_df.select("rules_source", "scored_answers", "score", "band"), [expected]
    )


def test_default_rules_rescale_mean_rating(spark, data):
    expected = [
        (row.submission_id, row.scored_answers, row.score and (row.score - 1) * 25)
        for row in collect_rows(scoring.score_submissions(spark, data.path))
    ]
    events_df = scoring.weighted_template_scores(spark, data.path)
    assert_rows_equal(
        events_df.select("submission_id", "scored_answers", "score"), expected
    )


def test_rerun_appends_events_only_when_rules_change(spark, lake, tmp_path):
    dataset = create_scoring_dataset(tmp_path / "first", None)
    revised_dataset = create_scoring_dataset(
        tmp_path / "second", {"rules": [{"question_key": "level", "best": 4}]}
    )
    for templates_df in (
        None,
        None,
        read_table(spark, revised_dataset.path, "templates"),
    ):
        events_df = scoring.weighted_template_scores(
            spark, dataset.path, lake=lake, templates=templates_df
        )
    assert_rows_equal(events_df.select("score"), [[75.0], [100.0]])


def test_custom_score_expression_overrides_ratings(spark, tmp_path):
    dataset = create_scoring_dataset(tmp_path, None)
    dataset.add("submissions", [{"submission_id": "blank", "template_id": "t"}])
    score_expr = expr("if(section_key = 'people', answer_numeric * 10, NULL)")
    events_df = scoring.score_submissions(spark, dataset.path, score=score_expr)
    assert_rows_equal(
        events_df.select("submission_id", "scored_answers", "score"),
        [("s", 2, 20), ("blank", 0, None)],
    )


def test_rerun_scores_only_new_submissions(spark, lake, tmp_path):
    dataset = create_scoring_dataset(tmp_path, None)
    scoring.score_submissions(spark, dataset.path, lake=lake)
    dataset.add("submissions", [{"submission_id": "later", "template_id": "t"}])
    events_df = scoring.score_submissions(spark, dataset.path, lake=lake)
    assert_rows_equal(
        events_df.select("submission_id", "score"), [("s", 4.0), ("later", None)]
    )


def test_point_rules_produce_expected_scores_and_rescore_only_on_change(
    spark, lake, tmp_path
):
    def add_rules_and_score(*rows):
        columns = "score_name question_key kind points low high choices"
        dataset.add("scoring_rules", make_rows(columns, *rows, template_id="t"))
        return scoring.custom_scoring_hooks(spark, dataset.path, lake=lake).select(
            "score_name", "score"
        )

    dataset = create_scoring_dataset(tmp_path, None)
    events_df = add_rules_and_score(
        ("maturity", "level", "scale", 3, 1, 5, None),
        ("maturity", "cleared", "range", 100, 1, 5, None),
        ("maturity", "aids", "picks", 10, None, None, ["a", "b", "b", "c"]),
        ("risk", "accidents", "range", 6, 30, None, None),
        ("risk", "owner", "no", -2, None, None, None),
        ("risk", "owner", "yes", 50, None, None, None),
        ("effort", "rhythm", "choice", 1, None, None, ["yearly"]),
    )
    initial_scores = [("maturity", 3 * 4 + 2 * 10), ("risk", 6 - 2), ("effort", 0)]
    assert_rows_equal(events_df, initial_scores)
    assert_rows_equal(
        add_rules_and_score(("effort", "rhythm", "choice", 7, None, None, ["Yearly"])),
        [*initial_scores, ("effort", 7)],
    )


def test_reliability_matches_hand_calculated_values(spark, tmp_path):
    submission_ratings = {
        "p": (1, 1, 3),
        "q": (2, 3, 3),
        "r": (3, 2, 3),
        "incomplete": (5, 5, 0),
    }
    answers = [
        (name, *answer)
        for name, ratings in submission_ratings.items()
        for answer in zip("abc", ratings, strict=True)
    ]
    dataset = DataFolder.create(
        tmp_path,
        questions=make_rows(
            "question_key", *"abc", template_id="t", question_type="rating"
        ),
        submissions=make_rows(
            "submission_id", *zip(submission_ratings), template_id="t"
        ),
        responses=make_rows("submission_id question_key answer_numeric", *answers),
    )
    # Item variances are 1, 1 and 0, cov(a, b) is 1/2, and the variance of the total score is 3.
    assert_rows_equal(
        scoring.questionnaire_reliability(spark, dataset.path),
        [
            ("t", "a", 3, 3, 0.5, 0.0, 0.5),
            ("t", "b", 3, 3, 0.5, 0.0, 0.5),
            ("t", "c", 3, 3, 0.5, 0.666666667, None),
        ],
    )


def test_classifies_rating_patterns(spark, tmp_path):
    # Questions are displayed in the order b, a, c, d, e. A 0 is out of range and does not count as a rating.
    submission_ratings = {
        "flat": "33033",
        "zigzag": "15150",
        "varied": "14444",
        "short": "20002",
        "blank": "00000",
    }
    answers = [
        (name, key, int(rating))
        for name, ratings in submission_ratings.items()
        for key, rating in zip("bacde", ratings)
    ]
    question_ordinals = zip("bacde", (1, 2, 2, 7, 9))
    dataset = DataFolder.create(
        tmp_path,
        questions=make_rows(
            "question_key ordinal",
            *question_ordinals,
            template_id="t",
            question_type="rating"
        ),
        submissions=make_rows(
            "submission_id", *zip(submission_ratings), template_id="t"
        ),
        responses=make_rows("submission_id question_key answer_numeric", *answers),
    )
    screened_df = scoring.screen_careless_submissions(spark, dataset.path)
    assert_rows_equal(
        screened_df.select(
            "submission_id", "ratings", "longest_run", "rating_stddev", "pattern"
        ),
        [
            ("flat", 4, 4, 0.0, "straight_line"),
            ("zigzag", 4, 1, 2.0, "alternating"),
            ("varied", 5, 4, 1.2, "varied"),
            ("short", 2, 2, 0.0, "too_short"),
        ],
    )
