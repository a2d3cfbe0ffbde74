"""Event contracts: validate each topic's payload fields and assign dead-letter reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from formlake.functions import variants
from formlake.functions.answers import has_content
from formlake.operators.payloads import PAYLOAD_EXPR
from formlake.schemas import RESPONSE_EVENT_FIELDS, SUBMISSION_EVENT_FIELDS, to_ddl

_COMMON_FIELDS = (
    "event_type",
    "event_time",
    "submission_id",
    "template_id",
    "respondent_id",
)

# Payload fields by topic. Optional fields are validated only when present.
REQUIRED_FIELDS = {
    "submissions": (*_COMMON_FIELDS, "channel", "answer_count"),
    "responses": (*_COMMON_FIELDS, "question_key"),
}
OPTIONAL_FIELDS = {"submissions": (), "responses": ("answer_text", "answer_numeric")}

_TYPE_CHECKS = {
    "string": "schema_of_variant({0}) = 'STRING'",
    "int": "schema_of_variant({0}) = 'BIGINT' AND try_cast({0} AS int) IS NOT NULL",
}
_FIELD_TYPES = {
    name: data_type
    for name, data_type in (SUBMISSION_EVENT_FIELDS | RESPONSE_EVENT_FIELDS).items()
    if data_type in _TYPE_CHECKS
}


def find_contract_violations(messages: DataFrame) -> DataFrame:
    """Return one row per message and field that violates the contract for the message's ``topic``."""
    stack_args = ", ".join(
        f"'{field}', {reason}" for field, reason in _build_violation_exprs().items()
    )
    return (
        _with_payload_fields(messages)
        .selectExpr(
            "topic",
            "topic_partition",
            "topic_offset",
            f"stack({len(_build_violation_exprs())}, {stack_args}) AS (field, reason)",
        )
        .filter("reason IS NOT NULL")
    )


def with_dead_letter_reason(messages: DataFrame) -> DataFrame:
    """Add a dead-letter ``reason`` column, which is null for valid messages."""
    is_valid = (
        f"coalesce({', '.join(_build_violation_exprs().values())}) IS NULL AS is_good"
    )
    validated = _with_payload_fields(messages).selectExpr(
        *messages.columns,
        f"inline(array(struct({is_valid}, members IS NOT NULL AS is_object)))",
    )
    reason = (
        when(col("is_good"), None)
        .when(col("is_object"), "contract")
        .when(~has_content(expr(PAYLOAD_EXPR)), "empty")
        .when(expr(f"{variants.parse_sql(PAYLOAD_EXPR)} IS NULL"), "unparseable")
        .otherwise("not_object")
    )
    return validated.select(*messages.columns, reason.alias("reason"))


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse the contract fields into ``members``, a struct of variants (null for non-object payloads)."""
    fields_ddl = to_ddl(dict.fromkeys(_FIELD_TYPES, "variant"))
    return variants.with_parsed(
        messages, "members", PAYLOAD_EXPR, f"struct<{fields_ddl}>"
    )


def _build_violation_exprs() -> dict[str, str]:
    """Map the payload root (``$``) and each field to SQL that returns its violation reason or null."""

    def build_topic_predicate(
        fields_by_topic: Mapping[str, Sequence[str]], name: str
    ) -> str:
        conditions = (
            f"topic = '{topic}'"
            for topic, fields in fields_by_topic.items()
            if name in fields
        )
        return " OR ".join(conditions) or "false"

    reasons = {"$": "if(members IS NULL, 'not_object', NULL)"}
    for name, data_type in _FIELD_TYPES.items():
        value = f"members.{name}"
        is_required = build_topic_predicate(REQUIRED_FIELDS, name)
        reasons[name] = f"""CASE
            WHEN members IS NULL OR NOT ({is_required} OR {build_topic_predicate(OPTIONAL_FIELDS, name)}) THEN NULL
            WHEN {_TYPE_CHECKS[data_type].format(value)} THEN NULL
            WHEN schema_of_variant({value}) != 'VOID' THEN 'wrong_type'
            WHEN {is_required} THEN 'missing'
        END"""
    return reasons
