"""Build a chronological audit trail for each submission from its stored records and events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    row_number,
)

from formlake.operators.joins import union_all
from formlake.operators.ordering import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    with_adjacent_rows,
)
from formlake.session import materialize

# Tie-break order for entries with the same timestamp.
ACTIONS = ("submission_stored", "response_stored", "submission_event", "response_event")
_ANSWER_SCHEMA = {
    "question_key": "string",
    "answer_numeric": "int",
    "answer_text": "string",
}
_ENTRY_ORDER = ("occurred_at", "action_rank", *_ANSWER_SCHEMA)
_IS_STORED = f"action_rank <= {ACTIONS.index('response_stored')}"
_ANSWER_VALUES_EXPR = "struct(answer_numeric, answer_text)"


def build_audit_trail(
    submissions: DataFrame,
    responses: DataFrame,
    submission_events: DataFrame,
    response_events: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Deduplicate and number each submission's audit entries, counting occurrences in ``copies``.

    Events must have their keys and an ``event_ts``. An event's ``store_state`` is "same" if it matches
    the stored record, "differs" if the numeric or text answer differs, or "absent" if none is stored.
    """
    entries = union_all(
        [
            _to_audit_entries(submissions, "submission_stored", "submitted_at"),
            _to_audit_entries(responses, "response_stored", "updated_at"),
            _to_audit_entries(submission_events, "submission_event", "event_ts"),
            _to_audit_entries(response_events, "response_event", "event_ts"),
        ]
    )
    # Materialize so the hot keys are computed once and the joins below are planned with their actual size.
    hot_keys = materialize(find_hot_keys(entries, ["submission_id"], max_group_rows))
    if hot_keys.isEmpty():
        trails = _build_unskewed_trails(entries)
    else:
        trails = _build_unskewed_trails(
            entries.join(hot_keys, "submission_id", "left_anti")
        ).unionByName(
            _build_skewed_trails(
                entries.join(hot_keys, "submission_id", "left_semi"), hot_keys
            )
        )
    store_state = f"""CASE
        WHEN {_IS_STORED} THEN NULL
        WHEN stored IS NULL THEN 'absent'
        WHEN answer_numeric <=> stored.answer_numeric AND answer_text <=> stored.answer_text THEN 'same'
        ELSE 'differs'
    END AS store_state"""
    return trails.withColumn(
        "action", get(lit(list(ACTIONS)), "action_rank")
    ).selectExpr(
        "submission_id",
        "position AS entry_number",
        "occurred_at",
        "action",
        *_ANSWER_SCHEMA,
        "copies",
        store_state,
    )


def _build_unskewed_trails(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add ``copies``, ``position`` and the ``stored`` values of their record.

    Every window is partitioned by submission, so they all share one shuffle. An entry is repeated
    once for each matching stored record.
    """
    # Each task sorts twice, by time and by question, so double the partitions to halve its rows.
    num_partitions = 2 * int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entry_window = Window.partitionBy("submission_id", *_ENTRY_ORDER).orderBy(
        "submission_id"
    )
    deduplicated = (
        entries.repartition(num_partitions, "submission_id")
        .withColumns(
            {
                "copies": count("*").over(entry_window),
                "copy": row_number().over(entry_window),
            }
        )
        .filter("copy = 1")
    )
    record_window = Window.partitionBy("submission_id", "question_key")
    stored_values = expr(
        f"if({_IS_STORED} AND submission_id IS NOT NULL, array_repeat({_ANSWER_VALUES_EXPR}, int(copies)), NULL)"
    )
    return (
        with_adjacent_rows(deduplicated, ["submission_id"], _ENTRY_ORDER)
        .withColumn("records", flatten(collect_list(stored_values).over(record_window)))
        .select(
            *entries.columns,
            "copies",
            "position",
            explode_outer("records").alias("stored"),
        )
    )


def _build_skewed_trails(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Build the same result as :func:`_build_unskewed_trails`, distributing each hot key across tasks."""
    deduplicated = entries.groupBy(*entries.columns).agg(count("*").alias("copies"))
    stored_records = entries.filter(_IS_STORED).selectExpr(
        "submission_id AS stored_submission_id",
        "question_key AS stored_question_key",
        f"{_ANSWER_VALUES_EXPR} AS stored",
    )
    join_condition = expr(
        "submission_id = stored_submission_id AND question_key <=> stored_question_key"
    )
    return (
        with_adjacent_rows(deduplicated, ["submission_id"], _ENTRY_ORDER, hot_keys)
        .join(stored_records, join_condition, "left")
        .select(*entries.columns, "copies", "position", "stored")
    )


def _to_audit_entries(
    records: DataFrame, action: str, timestamp_column: str
) -> DataFrame:
    answer_exprs = (
        name if name in records.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in _ANSWER_SCHEMA.items()
    )
    rank_expr = f"{ACTIONS.index(action)} AS action_rank"
    return records.selectExpr(
        "submission_id", f"{timestamp_column} AS occurred_at", rank_expr, *answer_exprs
    )
