"""Validate logged requests in bulk, accept or reject each as a whole, and cast the accepted bodies.

Each body is parsed once and validated within its row, by expressions generated from the rules in
``formlake.bodies``. The only shuffle is the one that deduplicates log rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from formlake.bodies import BODIES, Body, Member
from formlake.functions.columns import evaluate_once
from formlake.functions.variants import with_parsed
from formlake.operators.joins import union_all

IS_ACCEPTED = "outcome = 'accepted'"
IS_REJECTED = "outcome != 'accepted'"
DECISION_COLUMNS = ("request_id", "received_at", "route", "body", "outcome")

# SQL predicates that check a variant's type. An integer is a whole number or a string of digits with
# an optional sign; a variant renders 3.0 as 3, and only numbers with an exponent become doubles.
_TYPE_CHECKS = {
    "string": "schema_of_variant({0}) = 'STRING'",
    "integer": r"""schema_of_variant({0}) = 'BIGINT' OR string({0}) RLIKE r'\A[+-]?\d+\z'
        OR schema_of_variant({0}) = 'DOUBLE' AND rint(double({0})) = double({0})""",
    "boolean": "schema_of_variant({0}) = 'BOOLEAN'",
    "object": "try_cast({0} AS struct<>) IS NOT NULL",
    "list_of_objects": "forall(try_cast({0} AS array<struct<>>), each -> each IS NOT NULL)",
    "object_or_list": """try_cast({0} AS struct<>) IS NOT NULL
        OR try_cast({0} AS array<variant>) IS NOT NULL""",
}
# Free-form values are cast to string, which gives their JSON text.
_COLUMN_TYPES = {"integer": "int", "boolean": "boolean"}


def filter_by_route(requests: DataFrame, body: Body) -> DataFrame:
    """Return the requests sent to ``body.route``."""
    return requests.filter(f"route = '{body.route}'")


def find_schema_errors(requests: DataFrame, body: Body) -> DataFrame:
    """Return every missing or invalid field in the requests of one route, with its ``path``.

    Limits are storage constraints and are checked by :func:`decide`.
    """
    item_path = f"if(place > 0, format_string('{body.list_name}[%d]', place - 1), NULL)"
    return (
        _parse_body(filter_by_route(requests, body), body)
        .selectExpr(
            "request_id",
            f"posexplode({_build_body_errors_expr(body)}) AS (place, faults)",
        )
        .selectExpr("request_id", "place", "inline(faults)")
        .filter("reason != 'over_limit'")
        .selectExpr(
            "request_id",
            f"nvl(nullif(concat_ws('.', {item_path}, name), ''), '$') AS path",
            "reason",
        )
        .distinct()
    )


def decide(
    requests: DataFrame, body: Body, templates: DataFrame | None = None
) -> DataFrame:
    """Validate each distinct request of a route and add its ``outcome``: accepted, or the rejection reason.

    One invalid question or answer rejects the whole request. An accepted request also gets its body
    as a ``typed`` struct with defaults applied. If a body references a template, that template must
    exist in ``templates``.
    """
    parsed = _parse_body(filter_by_route(requests, body).distinct(), body)
    is_unknown_template = "false"
    if body.names_template:
        known_templates = templates.selectExpr("template_id AS known_template")
        parsed = parsed.join(
            known_templates,
            expr("known_template = string(members.template_id)"),
            "left",
        )
        is_unknown_template = "known_template IS NULL"
    typed_items = (
        f"transform(items, item -> struct({_cast_fields('item', body.item_members)}))"
    )
    validated = parsed.selectExpr(
        "*",
        f"flatten({_build_body_errors_expr(body)}).reason AS reasons",
        f"struct({_cast_fields('members', body.members)}, {typed_items} AS {body.list_name}) AS typed",
    )
    question_keys = f"typed.{body.list_name}.question_key"
    outcome_expr = f"""CASE
        WHEN size(array_remove(reasons, 'over_limit')) > 0 THEN 'invalid_body'
        WHEN size(reasons) > 0 THEN 'over_limit'
        WHEN size(array_distinct({question_keys})) < size({question_keys}) THEN 'repeated_key'
        WHEN {is_unknown_template} THEN 'unknown_template'
        ELSE 'accepted'
    END"""
    decisions = validated.withColumn("outcome", evaluate_once(expr(outcome_expr)))
    return decisions.select(
        *DECISION_COLUMNS, evaluate_once(col("typed")).alias("typed")
    )


def validate_all_requests(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the validation outcome of every distinct request, including those with an unknown route."""
    misrouted = requests.filter(
        f"route NOT IN ({_format_sql_literals(body.route for body in BODIES)})"
    )
    return union_all(
        [
            misrouted.distinct().withColumn("outcome", lit("unknown_route")),
            *(
                decide(requests, body, templates).select(*DECISION_COLUMNS)
                for body in BODIES
            ),
        ]
    )


def _parse_body(requests: DataFrame, body: Body) -> DataFrame:
    """Parse the body into ``members`` and ``items`` as structs of variants. Non-objects become null."""

    def build_variant_schema(*names: str) -> str:
        return "struct<{}>".format(", ".join(f"{name} variant" for name in names))

    body_schema = build_variant_schema(
        *(member.name for member in body.members), body.list_name
    )
    item_schema = build_variant_schema(*(member.name for member in body.item_members))
    return with_parsed(requests, "members", "body", body_schema).selectExpr(
        "*", f"try_cast(members.{body.list_name} AS array<{item_schema}>) AS items"
    )


def _build_body_errors_expr(body: Body) -> str:
    """Build SQL for arrays of (``name``, ``reason``) errors: one for the body, then one per item."""
    list_error = f"""CASE WHEN members.{body.list_name} IS NULL THEN 'missing'
        WHEN items IS NULL THEN 'wrong_type' END"""
    body_errors = _build_object_errors_expr(
        "members", body.members, **{body.list_name: list_error}
    )
    item_errors = f"transform(items, item -> {_build_object_errors_expr('item', body.item_members)})"
    return f"concat(array({body_errors}), coalesce({item_errors}, array()))"


def _build_object_errors_expr(
    struct_name: str, members: Sequence[Member], **extra_reasons: str
) -> str:
    reasons = {
        member.name: _build_field_error_expr(f"{struct_name}.{member.name}", member)
        for member in members
    } | extra_reasons
    error_structs = ", ".join(
        f"struct('{name}' AS name, {reason} AS reason)"
        for name, reason in reasons.items()
    )
    return f"""if({struct_name} IS NULL,
        array(struct(string(NULL) AS name, 'not_object' AS reason)),
        filter(array({error_structs}), finding -> finding.reason IS NOT NULL))"""


def _build_field_error_expr(value: str, member: Member) -> str:
    """Build SQL that returns the validation error for a field's variant value, or null if it is valid."""
    cases = {
        f"{value} IS NULL": "'missing'" if member.required else "NULL",
        f"is_variant_null({value})": "NULL" if member.nullable else "'wrong_type'",
        f"({_TYPE_CHECKS[member.type].format(value)}) IS NOT TRUE": "'wrong_type'",
    }
    if member.choices:
        cases[f"string({value}) NOT IN ({_format_sql_literals(member.choices)})"] = (
            "'bad_choice'"
        )
    if member.max_length:
        cases[f"length(string({value})) > {member.max_length}"] = "'over_limit'"
    if member.type == "integer":
        cases[f"try_cast({value} AS int) IS NULL"] = "'over_limit'"
    return "CASE {} END".format(
        " ".join(
            f"WHEN {condition} THEN {reason}" for condition, reason in cases.items()
        )
    )


def _cast_fields(struct_name: str, members: Sequence[Member]) -> str:
    def build_cast_expr(member: Member) -> str:
        value = f"try_cast({struct_name}.{member.name} AS {_COLUMN_TYPES.get(member.type, 'string')})"
        return (
            value
            if member.default is None
            else f"coalesce({value}, {member.default!r})"
        )

    return ", ".join(
        f"{build_cast_expr(member)} AS {member.name}" for member in members
    )


def _format_sql_literals(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)
