"""Test that intake computes each intermediate result once and still handles edge cases correctly."""

import json

import pytest
from pyspark.sql.functions import udf

from formlake import names
from formlake.operators import requests
from formlake.plans import flows, intake
from tests.support.compare import assert_rows_equal
from tests.support.dataset import DataFolder, parse_utc

NOW = parse_utc("2026-01-05T10:00")


def make_request(number, question_keys, **overrides):
    """Build a synthetic submission request that answers the given questions."""
    answers = [{"question_key": key, "answer_numeric": number} for key in question_keys]
    body = json.dumps(
        {"template_id": "t", "respondent_id": f"r{number}", "answers": answers}
    )
    return {
        "request_id": number,
        "received_at": NOW,
        "route": "/submissions",
        "body": body,
    } | overrides


@pytest.fixture
def odd(tmp_path):
    """Create edge cases: a duplicate row, one ID with two bodies, no answers, nulls, and a duplicate question key."""
    request_log = [
        *[make_request(1, "ab")] * 2,
        make_request(2, "a"),
        make_request(2, "ac"),
        make_request(3, ""),
        make_request(4, "b", received_at=None),
        make_request(5, "a", body=None),
        make_request(6, "a", route=None),
        make_request(7, "aa"),
        make_request(8, "c", request_id=None),
    ]
    return DataFolder.create(
        tmp_path,
        api_requests=request_log,
        templates=[{"template_id": "t"}, {"template_id": None}],
    )


def test_overview_is_idempotent_for_edge_case_requests(spark, odd, lake):
    for _ in range(2):
        overview_df = flows.requests_to_overview(spark, odd.path, lake=lake)
        assert_rows_equal(
            overview_df,
            [("t", "a", 3, 5 / 3, 2), ("t", "b", 2, 2.5, 2), ("t", "c", 2, 5.0, 2)],
        )
        assert (
            lake.table(names.SILVER_SUBMISSIONS).count()
            == lake.table(names.SUBMISSIONS).count()
            == 6
        )
        assert_rows_equal(
            lake.table(intake.REJECTED_REQUESTS).read().select("request_id"), [[5], [7]]
        )


def test_requests_are_validated_once_before_the_writers_start(
    spark, odd, lake, monkeypatch
):
    validation_count = spark.sparkContext.accumulator(0)
    counts_at_write_start = set()

    @udf("string")
    def count_validation(route):
        validation_count.add(1)
        return route

    def decide_spy(*args, original=requests.decide):
        return original(*args).withColumn("route", count_validation("route"))

    def run_together_spy(*args, original=intake.run_together):
        counts_at_write_start.add(validation_count.value)
        return original(*args)

    monkeypatch.setattr(requests, "decide", decide_spy)
    monkeypatch.setattr(intake, "run_together", run_together_spy)
    flows.requests_to_overview(spark, odd.path, lake=lake)
    assert counts_at_write_start == {validation_count.value} == {8}


def test_id_range_is_computed_once_for_both_topics(spark, odd, lake, monkeypatch):
    dataframe_cls = type(spark.range(0))
    agg_calls = []

    def agg_spy(df, *columns, original=dataframe_cls.agg):
        agg_calls.append(columns)
        return original(df, *columns)

    monkeypatch.setattr(dataframe_cls, "agg", agg_spy)
    flows.requests_to_overview(spark, odd.path, lake=lake)
    assert len(agg_calls) == 1


def test_edge_case_requests_report_stored_response_counts(spark, odd, lake):
    def run_intake():
        return intake.intake_submissions(spark, odd.path, lake=lake).select(
            "request_id", "response_count"
        )

    expected = [(1, 2), (2, 3), (2, 3), (3, 0), (4, 1), (None, 1)]
    assert_rows_equal(run_intake(), expected)
    odd.add("api_requests", [make_request(9, "ab"), make_request(1, "z")])
    assert_rows_equal(run_intake(), [(1, 3), *expected[1:], (9, 2)])


def test_response_count_includes_rows_from_interrupted_run(spark, lake, tmp_path):
    for job, question_keys in (
        (intake.intake_responses, "ab"),
        (intake.intake_submissions, "bc"),
    ):
        request_log = [make_request(1, question_keys)]
        dataset = DataFolder.create(
            tmp_path / question_keys,
            api_requests=request_log,
            templates=[{"template_id": "t"}],
        )
        result = job(spark, dataset.path, lake=lake)
    assert_rows_equal(result.select("request_id", "response_count"), [(1, 3)])


def test_initial_load_result_does_not_rescan_responses_or_requests(
    spark, odd, lake, capsys
):
    intake.intake_submissions(spark, odd.path, lake=lake).explain("formatted")
    plan = capsys.readouterr().out
    assert names.SUBMISSIONS in plan
    assert not [
        term for term in (names.RESPONSES, "api_requests", "Broadcast") if term in plan
    ]
