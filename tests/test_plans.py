"""Properties of the physical plans that keep the jobs scalable."""

import re

import pytest

from formlake import Topics
from formlake.bodies import SUBMISSION_BODY
from formlake.jobs import JOBS
from formlake.operators import (
    conform,
    constraints,
    events,
    intake,
    requests,
    scoring,
    trail,
)
from formlake.sources.datasets import read_answer_tables, read_tables

# Fully lazy jobs: the returned plan covers all of their work.
LAZY_JOBS = """
    answer_distribution answer_drift answer_sheet check_answer_domain check_event_contracts
    check_storage_limits check_unique_keys cohort_adoption delivery_lag_report feature_view_as_of
    find_orphan_rows form_drop_off form_progress latest_answers model_feedback model_quality_trend
    multiselect_entropy numeric_answer_quantiles publish_lag question_completion_rates
    question_overview_mart questionnaire_reliability reassessment_progress
    reconcile_answer_counts repeated_submissions respondent_section_ranks screen_careless_submissions
    section_maturity submission_completion_state submission_kpi_rollup submission_velocity
    template_documents validate_submission_requests validate_template_requests
""".split()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_single_partition_cross_join_forced_broadcast_or_python_udf(
    large, empty, plan, job
):
    forbidden_pattern = (
        "SinglePartition|Cartesian|NestedLoop|BroadcastExchange|Python|Pandas"
    )
    assert not re.findall(forbidden_pattern, plan(JOBS[job](large, empty.path)))


def test_overview_reads_four_columns_and_shuffles_once(large, empty, plan):
    plan_text = plan(JOBS["question_overview_mart"](large, empty.path))
    assert plan_text.count("Exchange") == 1
    assert (
        "struct<template_id:string,respondent_id:string,question_key:string,answer_numeric:int>"
        in plan_text
    )


def test_rating_range_filter_is_pushed_down(large, empty, plan):
    plan_text = plan(
        scoring.compute_submission_scores(*read_answer_tables(large, empty.path))
    )
    assert (
        "GreaterThanOrEqual(answer_numeric,1), LessThanOrEqual(answer_numeric,5)"
        in plan_text
    )
    assert "answer_text" not in plan_text


def test_filters_do_not_reparse_payload(large, empty, plan):
    decoded_df = events.decode_responses(
        Topics.in_folder(empty.path).responses.read(large)
    )
    assert (
        plan(conform.filter_valid_events(decoded_df, ["submission_id"])).count(
            "from_json"
        )
        == 1
    )


def test_request_body_is_parsed_and_cast_once(large, empty, plan):
    requests_df, templates_df = read_tables(
        large, empty.path, "api_requests", "templates"
    )
    decisions_df = requests.decide(requests_df, SUBMISSION_BODY, templates_df)
    plan_text = plan(
        intake.build_response_rows(intake.extract_accepted_submissions(decisions_df))
    )
    assert plan_text.count("parseJson") == 1
    assert not re.search(r"Filter .*transform\(", plan_text)


def test_audit_trail_shuffles_once(large, awkward, plan):
    store_dfs = read_tables(large, awkward.path, "submissions", "responses")
    fact_dfs = read_tables(large, awkward.path, "submission_facts", "response_facts")
    plan_text = plan(
        trail.build_audit_trail(
            *store_dfs,
            *(conform.filter_valid_events(df, ["submission_id"]) for df in fact_dfs)
        )
    )
    assert re.findall(r"Exchange|Join|Aggregate|Sort", plan_text) == [
        "Sort",
        "Sort",
        "Exchange",
    ]


def test_orphan_check_aggregates_before_join(large, empty, plan):
    lines = plan(JOBS["find_orphan_rows"](large, empty.path)).splitlines()
    shuffle_inputs = [
        next_line
        for line, next_line in zip(lines, lines[1:], strict=False)
        if "Exchange" in line
    ]
    assert shuffle_inputs and all("HashAggregate" in line for line in shuffle_inputs)


def test_constraint_checks_broadcast_neither_responses_nor_submissions(
    spark, awkward, plan
):
    violations_df = constraints.find_violations(
        *read_answer_tables(spark, awkward.path), constraints.DEFAULT_CONSTRAINTS
    )
    assert violations_df.collect()
    # After execution, the explain output contains both the initial plan and the final adaptive (AQE) plan.
    assert set(re.findall(r"(\w+Join) \[(\w+)", plan(violations_df))) == {
        ("BroadcastHashJoin", "question_key"),
        ("SortMergeJoin", "submission_id"),
        ("BroadcastHashJoin", "template_id"),
    }
