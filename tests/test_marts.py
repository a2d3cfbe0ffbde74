"""Test view and gold table refresh behaviour, and the error bounds of the approximate marts."""

import pytest

from formlake import names
from formlake.plans import marts, quality
from tests.support import rules
from tests.support.compare import (
    assert_schema,
    assert_rows_equal,
    group_rows,
    mean,
    drop_nulls,
    collect_rows,
)
from tests.support.dataset import DataFolder

FACT = {
    "template_id": "t",
    "question_key": "k",
    "respondent_id": "",
    "answer_numeric": 2,
}


def assert_approx_count(estimate, rows):
    exact_count = len(set(drop_nulls(row.respondent_id for row in rows)))
    assert abs(estimate - exact_count) <= (
        max(2, 0.1 * exact_count) if exact_count else 0
    )


def test_overview(spark, data):
    result = marts.question_overview_mart(spark, data.path)
    assert_schema(
        result,
        """template_id string, question_key string, responses bigint, avg_score double,
        unique_respondents bigint""",
    )
    facts_by_question = group_rows(data["response_facts"], "template_id question_key")
    for row in collect_rows(result):
        facts = facts_by_question.pop(row.pick("template_id", "question_key"))
        assert row.responses == len(facts)
        assert row.avg_score == pytest.approx(
            mean(fact.answer_numeric for fact in facts)
        )
        assert_approx_count(row.unique_respondents, facts)
    assert not facts_by_question


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark, tmp_path):
    facts = [FACT | {"respondent_id": f"org-{i}"} for i in range(60_000)]
    dataset = DataFolder.create(tmp_path, response_facts=facts)
    estimate = (
        marts.question_overview_mart(spark, dataset.path).first().unique_respondents
    )
    assert estimate == pytest.approx(60_000, rel=0.05)
    dataset.add("response_facts", facts[::-2])
    assert (
        marts.question_overview_mart(spark, dataset.path).first().unique_respondents
        == estimate
    )


def test_reach_rollup(spark, data):
    facts = rules.parse_timestamped_events(
        data["response_facts"], "template_id", "respondent_id"
    )
    facts_by_period = (
        group_rows(facts, lambda fact: (fact.template_id, "day", fact.event_ts.date()))
        | group_rows(
            facts,
            lambda fact: (
                fact.template_id,
                "month",
                fact.event_ts.date().replace(day=1),
            ),
        )
        | group_rows(facts, lambda fact: (fact.template_id, "all", None))
    )
    result = marts.respondent_reach_rollup(spark, data.path)
    assert_schema(
        result,
        """template_id string, grain string, period_start date, responses bigint,
        unique_respondents bigint""",
    )
    for row in collect_rows(result):
        period_facts = facts_by_period.pop(
            row.pick("template_id", "grain", "period_start")
        )
        assert row.responses == len(period_facts)
        assert_approx_count(row.unique_respondents, period_facts)
    assert not facts_by_period


def test_quantiles(spark, data):
    numeric_facts = [
        fact for fact in data["response_facts"] if fact.answer_numeric is not None
    ]
    facts_by_question = group_rows(numeric_facts, "template_id question_key")
    result = marts.numeric_answer_quantiles(spark, data.path)
    assert_schema(
        result,
        """template_id string, question_key string, value_count bigint, min_value int, p25 int,
        p50 int, p75 int, p95 int, max_value int""",
    )
    for row in collect_rows(result):
        values = [
            fact.answer_numeric
            for fact in facts_by_question.pop(row.pick("template_id", "question_key"))
        ]
        assert row.pick("value_count", "min_value", "max_value") == (
            len(values),
            min(values),
            max(values),
        )
        for percent in (25, 50, 75, 95):
            quantile = row[f"p{percent}"]
            assert quantile in values
            assert 100 * sum(value <= quantile for value in values) >= (
                percent - 1
            ) * len(values)
            assert 100 * sum(value < quantile for value in values) <= (
                percent + 1
            ) * len(values)
    assert not facts_by_question


def test_views_reflect_silver_updates_but_gold_requires_refresh(spark, lake, tmp_path):
    dataset = DataFolder.create(tmp_path, response_facts=[FACT])
    marts.question_overview_mart(spark, dataset.path, lake=lake).collect()
    marts.build_gold_question_summary(spark, dataset.path, lake=lake)
    dataset.add("response_facts", [FACT | {"answer_numeric": 4}])

    assert spark.table(lake.full_name(names.STAGED_RESPONSES)).count() == 2
    assert_rows_equal(
        spark.table(lake.full_name(names.OVERVIEW_MART)), [("t", "k", 2, 3.0, 1)]
    )
    stale_df = marts.build_gold_question_summary(spark, dataset.path, lake=lake)
    assert_rows_equal(stale_df, [("t", "k", 1, 2.0)])
    refreshed_df = marts.build_gold_question_summary(
        spark, dataset.path, lake=lake, refresh=True
    )
    assert_rows_equal(refreshed_df, [("t", "k", 2, 3.0)])


def test_not_null_check_reports_pass_and_fail(spark, lake, tmp_path):
    dataset = DataFolder.create(tmp_path, response_facts=[FACT | {"question_key": ""}])
    quality.check_question_key_not_null(spark, dataset.path, lake=lake)
    dataset.add("response_facts", [{}, {}])
    quality.check_question_key_not_null(spark, dataset.path, lake=lake)
    findings_df = (
        lake.table(quality.STAGING_FINDINGS).read().select("failing_rows", "passed")
    )
    assert_rows_equal(findings_df, [(0, True), (2, False)])
