"""Test constraints, feature vectors, scoring and the audit trail against Python reference implementations."""

from collections import Counter

import pytest

from formlake.operators import reassessment, trail
from formlake.operators.conform import filter_valid_events
from formlake.operators.constraints import Constraint
from formlake.plans import features, quality, scoring
from formlake.sources.datasets import read_answer_tables, read_tables
from tests.support import rules
from tests.support.compare import (
    assert_rows_equal,
    group_rows,
    nulls_first_key,
    drop_nulls,
)
from tests.support.dataset import DataFolder, Record, make_rows, parse_utc


def join_responses_to_questions(data):
    """Inner join responses to questions on the submission's template ID and the question key."""
    template_ids = {row.submission_id: row.template_id for row in data["submissions"]}
    questions = {
        row.pick("template_id", "question_key"): row for row in data["questions"]
    }
    for response in data["responses"]:
        if question := questions.get(
            (template_ids[response.submission_id], response.question_key)
        ):
            yield Record(
                question | response,
                value=rules.get_json_field(response.answer_json, "value"),
            )


def find_constraint_violations(answer):
    question_type = answer.question_type
    number = answer.answer_numeric
    text = answer.answer_text
    selection_count = len(set(rules.filter_strings(answer.value) or ()))
    if question_type == "number" and number is not None and not 0 <= number <= 744:
        yield "min_value" if number < 0 else "max_value", number
    if question_type == "text" and len(text or "") > 500:
        yield "max_length", len(text)
    if question_type == "multi_select" and selection_count > 3:
        yield "max_picks", selection_count
    if (
        (number is not None and question_type not in ("number", "rating"))
        or (text is not None and question_type not in ("text", "single_select"))
        or (
            answer.value is not None
            and type(answer.value)
            is not {"boolean": bool, "multi_select": list}.get(question_type)
        )
    ):
        yield "answer_type", None


def test_default_constraints(spark, data):
    assert_rows_equal(
        quality.check_answer_constraints(spark, data.path),
        [
            (
                answer.response_id,
                kind,
                *answer.pick("submission_id", "template_id", "question_key"),
                observed,
            )
            for answer in join_responses_to_questions(data)
            for kind, observed in find_constraint_violations(answer)
        ],
        """response_id string, constraint_kind string, submission_id string, template_id string,
        question_key string, observed bigint""",
    )


def test_strictest_overlapping_constraint_is_reported_once(spark, tmp_path):
    question_keys = [(template_id, key) for template_id in "tu" for key in "ab"]
    dataset = DataFolder.create(
        tmp_path,
        questions=make_rows(
            "template_id question_key", *question_keys, question_type="text"
        ),
        submissions=make_rows("submission_id template_id", "tt", "uu"),
        responses=make_rows(
            "submission_id question_key", *question_keys, answer_text="😀😀 "
        ),
    )
    constraints = [
        Constraint("max_length", 3, "text"),
        Constraint("max_length", 2, template_id="t"),
        Constraint("max_length", 1, question_key="a"),
    ]
    violations_df = quality.check_answer_constraints(
        spark, dataset.path, constraints=constraints
    )
    assert_rows_equal(
        violations_df.select("template_id", "question_key", "observed"),
        [("t", "a", 3), ("t", "b", 3), ("u", "a", 3)],
    )
    assert quality.check_answer_constraints(
        spark, dataset.path, constraints=[]
    ).isEmpty()


@pytest.mark.parametrize(
    "faulty", [("max_size", 3), ("max_picks",), ("min_value", "3")]
)
def test_rejects_invalid_constraints(faulty):
    with pytest.raises(ValueError, match="constraint"):
        Constraint(*faulty)


def get_feature_labels(question):
    if question.question_type.endswith("_select"):
        options = rules.get_json_field(question.options_json, "options")
        labels = (
            [option.get("label") for option in options if type(option) is dict]
            if type(options) is list
            else []
        )
        return list(dict.fromkeys(rules.filter_strings(labels)))
    return [None] * (question.question_type in ("number", "rating", "boolean"))


def get_feature_value(answer, label):
    match answer and answer.question_type:
        case "number":
            return answer.answer_numeric
        case "rating" if answer.answer_numeric in range(1, 6):
            return answer.answer_numeric
        case "boolean" if type(answer.value) is bool:
            return answer.value
        case "single_select" if answer.answer_text is not None:
            return answer.answer_text == label
        case "multi_select" if type(answer.value) is list:
            return label in answer.value


def test_feature_vectors_and_layout(spark, data, lake):
    answers = {
        row.pick("submission_id", "question_key"): row
        for row in join_responses_to_questions(data)
    }
    sorted_questions = sorted(
        data["questions"], key=lambda q: q.pick("ordinal", "question_key")
    )
    layouts = group_rows(
        (
            Record(q, label=label)
            for q in sorted_questions
            for label in get_feature_labels(q)
        ),
        "template_id",
    )
    assert_rows_equal(
        features.answer_feature_matrix(spark, data.path, lake=lake),
        [
            (
                *submission.pick(
                    "submission_id", "template_id", "respondent_id", "submitted_at"
                ),
                [
                    get_feature_value(
                        answers.get((submission.submission_id, feature.question_key)),
                        feature.label,
                    )
                    for feature in layouts[(submission.template_id,)]
                ],
            )
            for submission in data["submissions"]
        ],
        """submission_id string, template_id string, respondent_id string, submitted_at timestamp,
        features array<double>""",
    )
    assert_rows_equal(
        lake.table(features.ANSWER_FEATURE_LAYOUT).read(),
        [
            (
                feature.template_id,
                position,
                *feature.pick("question_key", "question_type", "label"),
            )
            for layout in layouts.values()
            for position, feature in enumerate(layout)
        ],
    )


def is_applicable(rule):
    if rule.kind in ("range", "scale"):
        return None in (rule.low, rule.high) or rule.low <= rule.high
    return (
        bool(drop_nulls(rule.choices or ()))
        if rule.kind in ("choice", "picks")
        else rule.kind in ("yes", "no")
    )


def count_rule_matches(rule, answer):
    bounds = drop_nulls([rule.low, answer.answer_numeric, rule.high])
    in_bounds = answer.answer_numeric is not None and bounds == sorted(bounds)
    choices = set(drop_nulls(rule.choices or ()))
    if rule.kind == "scale":
        return answer.answer_numeric if in_bounds else None
    return {
        "range": in_bounds,
        "choice": answer.answer_text in choices,
        "picks": len(choices.intersection(rules.filter_strings(answer.value) or ())),
        "yes": answer.value is True,
        "no": answer.value is False,
    }[rule.kind] or None


def test_scoring_applies_valid_rules_and_quarantines_invalid_rules(spark, data, lake):
    answers = {
        row.pick("submission_id", "question_key"): row
        for row in join_responses_to_questions(data)
    }
    question_keys = {q.pick("template_id", "question_key") for q in data["questions"]}
    valid_rules = [
        rule
        for rule in data["scoring_rules"]
        if rule.pick("template_id", "question_key") in question_keys
        and rule.points is not None
        and is_applicable(rule)
    ]
    rules_by_template = group_rows(valid_rules, "template_id")
    expected = []
    for submission in data["submissions"]:
        for (score_name,), score_rules in group_rows(
            rules_by_template[(submission.template_id,)], "score_name"
        ).items():
            rule_answers = [
                (rule, answers.get((submission.submission_id, rule.question_key)))
                for rule in score_rules
            ]
            rule_results = [
                (rule.points, count_rule_matches(rule, answer))
                for rule, answer in rule_answers
                if answer
            ]
            rule_scores = [
                points * multiplier
                for points, multiplier in rule_results
                if multiplier is not None
            ]
            expected.append(
                (
                    submission.submission_id,
                    score_name,
                    len(rule_scores),
                    sum(rule_scores),
                )
            )
    events_df = scoring.custom_scoring_hooks(spark, data.path, lake=lake)
    assert_rows_equal(
        events_df.select("submission_id", "score_name", "matched_rules", "score"),
        expected,
    )
    assert lake.table(scoring.INVALID_RULES).count() == len(
        data["scoring_rules"]
    ) - len(valid_rules)


def test_audit_trail(spark, data, lake):
    answer_columns = ("question_key", "answer_numeric", "answer_text")
    submission_events = data["submission_facts"] + rules.submission_events(data)
    response_events = data["response_facts"] + rules.response_events(data)
    valid_events = rules.parse_timestamped_events(
        submission_events, "submission_id"
    ), rules.parse_timestamped_events(response_events, "submission_id", "question_key")
    sources = zip(
        [data["submissions"], data["responses"], *valid_events],
        ["submitted_at", "updated_at", *["event_ts"] * 2],
    )
    entry_counts = Counter(
        (row.submission_id, row[time_column], rank, *map(row.get, answer_columns))
        for rank, (rows, time_column) in enumerate(sources)
        for row in rows
    )
    stored_by_key = {
        (submission_id, question_key): values
        for submission_id, _, rank, question_key, *values in entry_counts
        if rank < 2
    }
    expected = []
    for entries in group_rows(
        sorted(entry_counts, key=lambda entry: nulls_first_key(*entry)),
        lambda entry: entry[0],
    ).values():
        for entry_number, entry in enumerate(entries, 1):
            submission_id, occurred_at, rank, question_key, *values = entry
            stored = stored_by_key.get((submission_id, question_key))
            state = (
                None
                if rank < 2
                else "same" if stored == values else "differs" if stored else "absent"
            )
            expected.append(
                (
                    submission_id,
                    entry_number,
                    occurred_at,
                    trail.ACTIONS[rank],
                    *entry[3:],
                    entry_counts[entry],
                    state,
                )
            )
    assert_rows_equal(
        quality.submission_audit_trail(spark, data.path, lake=lake),
        expected,
        """submission_id string, entry_number bigint, occurred_at timestamp, action string,
        question_key string, answer_numeric int, answer_text string, copies bigint, store_state string""",
    )
    assert lake.table(quality.UNTRACEABLE_SUBMISSIONS).count() == len(
        submission_events
    ) - len(valid_events[0])
    assert lake.table(quality.UNTRACEABLE_RESPONSES).count() == len(
        response_events
    ) - len(valid_events[1])


def test_splitting_skewed_submission_preserves_audit_trail(spark, awkward):
    *stored_tables, submission_facts_df, response_facts_df = read_tables(
        spark,
        awkward.path,
        "submissions",
        "responses",
        "submission_facts",
        "response_facts",
    )
    events = filter_valid_events(
        submission_facts_df, ["submission_id"]
    ), filter_valid_events(response_facts_df, ["submission_id", "question_key"])
    assert_rows_equal(
        trail.build_audit_trail(*stored_tables, *events, max_group_rows=3),
        trail.build_audit_trail(*stored_tables, *events),
    )


@pytest.mark.parametrize("max_group_rows", [0, 3, 100])
def test_audit_trail_handles_duplicates_and_null_keys(spark, tmp_path, max_group_rows):
    timestamp = parse_utc("2026-01-01")
    answer_columns = "submission_id question_key answer_text"
    stored_rows = [
        ("s", "q", "a"),
        ("s", "q", None),
        ("t", None, "a"),
        (None, "q", "a"),
        (None, "q", "a"),
    ]
    event_rows = [("s", "q", None), ("s", "q", None), ("s", "", None)]
    dataset = DataFolder.create(
        tmp_path,
        submissions=make_rows("submission_id", ["s"], ["s"], submitted_at=timestamp),
        responses=make_rows(answer_columns, *stored_rows, updated_at=timestamp),
        submission_facts=make_rows(
            "submission_id", ["t"], ["u"], event_time=timestamp.isoformat()
        ),
        response_facts=make_rows(
            answer_columns, *event_rows, event_time=timestamp.isoformat()
        ),
    )
    tables = read_tables(
        spark,
        dataset.path,
        "submissions",
        "responses",
        "submission_facts",
        "response_facts",
    )
    events = (
        filter_valid_events(facts_df, ["submission_id"]) for facts_df in tables[2:]
    )
    assert_rows_equal(
        trail.build_audit_trail(*tables[:2], *events, max_group_rows).drop(
            "occurred_at", "answer_numeric"
        ),
        [
            (None, 1, "response_stored", "q", "a", 2, None),
            *[("s", 1, "submission_stored", None, None, 2, None)] * 2,
            *[("s", 2, "response_stored", "q", None, 1, None)] * 2,
            *[("s", 3, "response_stored", "q", "a", 1, None)] * 2,
            ("s", 4, "response_event", "", None, 1, "absent"),
            ("s", 5, "response_event", "q", None, 2, "same"),
            ("s", 5, "response_event", "q", None, 2, "differs"),
            ("t", 1, "response_stored", None, "a", 1, None),
            ("t", 2, "submission_event", None, None, 1, "differs"),
            ("u", 1, "submission_event", None, None, 1, "absent"),
        ],
    )


def test_splitting_skewed_respondent_preserves_rating_changes(spark, awkward):
    tables = read_tables(spark, awkward.path, "templates") + read_answer_tables(
        spark, awkward.path
    )
    assert_rows_equal(
        reassessment.compute_rating_changes(*tables, max_group_rows=3),
        reassessment.compute_rating_changes(*tables),
    )
