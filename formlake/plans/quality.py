"""Data quality checks for the store, topics and silver facts, and backfill of missing events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formlake import names
from formlake.operators import contracts, delivery, events, quality, repeats, trail
from formlake.operators.completion import SLOT_KEY_COLUMNS
from formlake.operators.conform import filter_invalid_events, filter_valid_events
from formlake.operators.constraints import (
    DEFAULT_CONSTRAINTS,
    Constraint,
    find_violations,
)
from formlake.operators.joins import union_all
from formlake.plans.marts import stage_responses
from formlake.schemas import MAX_LENGTHS
from formlake.session import truncate_lineage, materialize, run_together
from formlake.sources.audit import report_finding
from formlake.sources.datasets import (
    Source,
    read_answer_tables,
    read_table,
    read_tables,
)
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topics

STAGING_FINDINGS = "audit.staging_findings"
TEST_REPORT = "audit.data_test_report"
CONSTRAINT_VIOLATIONS = "audit.constraint_violations"
AUDIT_TRAIL = "audit.submission_trail"
UNTRACEABLE_SUBMISSIONS = "quarantine.untraceable_submission_events"
UNTRACEABLE_RESPONSES = "quarantine.untraceable_response_events"

# Silver columns with NOT NULL and maximum length constraints in the operational store.
LIMITED_COLUMNS = {
    "submission_facts": ("submission_id", "template_id", "respondent_id", "channel"),
    "response_facts": ("submission_id", "template_id", "respondent_id", "question_key"),
}

UNIQUE_KEYS = (
    ("templates", ("template_id",)),
    ("questions", ("question_id",)),
    ("questions", ("template_id", "question_key")),
    ("submissions", ("submission_id",)),
    ("responses", ("response_id",)),
    ("responses", ("submission_id", "question_key")),
    ("submission_facts", ("submission_id",)),
    ("response_facts", ("submission_id", "question_key")),
)

# Each entry is (child table, parent table, join key).
FOREIGN_KEYS = (
    ("questions", "templates", "template_id"),
    ("submissions", "templates", "template_id"),
    ("responses", "submissions", "submission_id"),
    ("submission_facts", "templates", "template_id"),
    ("response_facts", "templates", "template_id"),
    ("response_facts", "submission_facts", "submission_id"),
)


def report_null_question_keys(
    lake: Lakehouse, staged_responses: DataFrame
) -> DataFrame:
    """Report whether any staged responses have a null question key, and return the failing rows."""
    failing_rows = quality.find_null_rows(staged_responses, "question_key")
    report_finding(
        lake,
        STAGING_FINDINGS,
        "staged responses have a question key",
        failing_rows.count(),
    )
    return failing_rows


def check_question_key_not_null(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Check the staging view for null question keys, and return the failing rows."""
    lake = lake or Lakehouse.scratch(spark)
    return report_null_question_keys(lake, stage_responses(spark, source, lake=lake))


def check_event_contracts(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Return all event contract violations in the messages of both topics."""
    return contracts.find_contract_violations(
        (topics or Topics.in_folder(source)).read_both(spark)
    )


def check_storage_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Find silver facts that violate the operational store's NOT NULL or maximum length constraints."""

    def check_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        limits = {column: MAX_LENGTHS[column] for column in columns}
        violations = quality.count_limit_violations(
            read_table(spark, source, table), "submission_id", limits
        )
        return violations.selectExpr(f"'{table}' AS table_name", "*")

    return union_all(
        check_table(table, columns) for table, columns in LIMITED_COLUMNS.items()
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary and composite keys in the store and in silver."""

    def find_duplicates(table: str, keys: tuple[str, ...]) -> DataFrame:
        key_kind, key_2 = (
            ("primary", "string(NULL)") if len(keys) == 1 else ("composite", keys[1])
        )
        return quality.find_duplicate_keys(
            read_table(spark, source, table), keys
        ).selectExpr(
            f"'{table}' AS table_name",
            f"'{key_kind}' AS key_kind",
            f"{keys[0]} AS key_1",
            f"{key_2} AS key_2",
            "row_count",
        )

    return union_all(find_duplicates(table, keys) for table, keys in UNIQUE_KEYS)


def find_orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no matching parent row in the store and in silver."""

    def find_missing_parents(child: str, parent: str, key: str) -> DataFrame:
        return quality.find_orphan_keys(
            *read_tables(spark, source, child, parent), key
        ).selectExpr(
            f"'{child}' AS child_table",
            f"'{parent}' AS parent_table",
            f"{key} AS missing_key",
            "row_count",
        )

    return union_all(find_missing_parents(*foreign_key) for foreign_key in FOREIGN_KEYS)


def check_answer_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Report stored answers with an unknown question, an out-of-range rating or an invalid option."""
    return quality.find_out_of_domain_answers(*read_answer_tables(spark, source))


def check_answer_constraints(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    constraints: Sequence[Constraint] = DEFAULT_CONSTRAINTS,
) -> DataFrame:
    """Persist all violations of author-defined constraints, without modifying the stored answers."""
    violations = find_violations(*read_answer_tables(spark, source), constraints)
    return (
        (lake or Lakehouse.scratch(spark))
        .table(CONSTRAINT_VIOLATIONS)
        .replace(violations)
        .read()
    )


def data_test_report(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Run all data tests on the silver facts and store the report as a quality gate for the marts."""
    report = run_silver_tests(
        *read_tables(spark, source, "submission_facts", "response_facts", "templates")
    )
    return (lake or Lakehouse.scratch(spark)).table(TEST_REPORT).replace(report).read()


def run_silver_tests(
    submissions: DataFrame, responses: DataFrame, templates: DataFrame
) -> DataFrame:
    """Test both silver fact tables and return one row per data test with its failing row count."""

    def build_common_tests(
        topic: str, event_type: str
    ) -> list[quality.RowTest | quality.KeyTest]:
        return [
            *map(quality.not_null, contracts.REQUIRED_FIELDS[topic]),
            quality.accepted_values("event_type", event_type),
            quality.valid_time("event_time"),
            quality.relationships("template_id", templates),
        ]

    submission_tests = [
        *build_common_tests("submissions", names.SUBMISSION_EVENT_TYPE),
        quality.unique("submission_id"),
    ]
    response_tests = [
        *build_common_tests("responses", names.RESPONSE_EVENT_TYPE),
        quality.relationships("submission_id", submissions),
    ]
    return quality.run_tests(
        "submission_facts", submissions, submission_tests
    ).unionByName(quality.run_tests("response_facts", responses, response_tests))


def reconcile_answer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Find submissions whose declared answer count differs from their response count in silver."""
    return quality.find_answer_count_mismatches(
        *read_tables(spark, source, "submission_facts", "response_facts")
    )


def repeated_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate submissions created by request retries, which the marts double-count."""
    return repeats.find_duplicate_submissions(
        *read_tables(spark, source, "submissions", "responses")
    )


def delivery_lag_report(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Report each topic's daily volume, malformed events and lag from event time to arrival."""
    return delivery.compute_delivery_lag(
        (topics or Topics.in_folder(source)).read_both(spark)
    )


def submission_audit_trail(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Persist each submission's records and events in order, flagging events that don't match the store.

    Events are read from silver and the topics. Those missing a key or timestamp are quarantined.
    """
    lake, topics = lake or Lakehouse.scratch(spark), topics or Topics.in_folder(source)
    submission_events, response_events = read_tables(
        spark, source, "submission_facts", "response_facts"
    )
    submission_events = submission_events.union(
        materialize(events.decode_submissions(topics.submissions.read(spark)))
    )
    response_events = response_events.union(
        materialize(events.decode_responses(topics.responses.read(spark)))
    )
    tables = {
        AUDIT_TRAIL: trail.build_audit_trail(
            *read_tables(spark, source, "submissions", "responses"),
            filter_valid_events(submission_events, ["submission_id"]),
            filter_valid_events(response_events, SLOT_KEY_COLUMNS),
        ),
        UNTRACEABLE_SUBMISSIONS: filter_invalid_events(
            submission_events, ["submission_id"]
        ),
        UNTRACEABLE_RESPONSES: filter_invalid_events(response_events, SLOT_KEY_COLUMNS),
    }
    run_together(
        spark, *(partial(lake.table(name).replace, df) for name, df in tables.items())
    )
    return lake.table(AUDIT_TRAIL).read()


def backfill_lost_events(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    topics: Topics | None = None,
) -> DataFrame:
    """Republish events for stored records that are missing from both the topics and silver.

    If provided, ``topics`` is both source and sink, so a rerun finds nothing missing. Otherwise the
    dataset's topics are only read, and the events are published to the lakehouse's topics.
    """
    source_topics = topics or Topics.in_folder(source)
    sink_topics = topics or (lake or Lakehouse.scratch(spark)).topics()
    store_tables = read_tables(spark, source, "submissions", "responses")

    def backfill_submissions() -> DataFrame:
        facts = read_table(spark, source, "submission_facts")
        missing = truncate_lineage(
            delivery.find_missing_submissions(
                *store_tables, facts, source_topics.submissions.read(spark)
            )
        )
        sink_topics.submissions.publish(events.encode_submissions(missing))
        return missing

    def backfill_responses() -> DataFrame:
        facts = read_table(spark, source, "response_facts")
        missing = truncate_lineage(
            delivery.find_missing_responses(
                *store_tables, facts, source_topics.responses.read(spark)
            )
        )
        sink_topics.responses.publish(events.encode_responses(missing))
        return missing

    return delivery.build_missing_records_report(
        *run_together(spark, backfill_submissions, backfill_responses)
    )
