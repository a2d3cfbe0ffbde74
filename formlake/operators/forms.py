"""Rebuild in-progress forms from the edit log: current answers, history, progress and requests.

Edits are ordered by client timestamp and then by id, regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from formlake.bodies import DEFAULT_CHANNEL
from formlake.functions import variants
from formlake.functions.columns import evaluate_once
from formlake.operators.ordering import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    get_top_row_per_key,
    with_adjacent_rows,
)

ANSWER_KEYS = ("form_id", "question_key")
EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit of each answer, even if it clears the answer."""
    projected = edits.select(
        *ANSWER_KEYS,
        "edit_id",
        "template_id",
        "respondent_id",
        "value_json",
        "edited_at",
    )
    return get_top_row_per_key(projected, ANSWER_KEYS, EDIT_ORDER)


def build_answer_snapshot(distinct_edits: DataFrame) -> DataFrame:
    """Return the current value of each answer and its number of ``revisions``."""
    return _merge_snapshot_rows(distinct_edits.withColumn("revisions", lit(1)))


def merge_snapshots(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two snapshots, which must be built from disjoint sets of edits."""
    return _merge_snapshot_rows(stored.unionByName(new))


def _merge_snapshot_rows(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*ANSWER_KEYS)
        .agg(
            F.max(struct(*EDIT_ORDER, "value_json")).alias("top"),
            F.sum("revisions").alias("revisions"),
        )
        .select(
            *ANSWER_KEYS, "top.edit_id", "top.value_json", "top.edited_at", "revisions"
        )
    )


def build_revision_history(
    edits: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each distinct edit with its revision number, previous value and validity range."""
    ordered = with_adjacent_rows(
        edits.select(*ANSWER_KEYS, *EDIT_ORDER, "value_json").distinct(),
        ANSWER_KEYS,
        EDIT_ORDER,
        find_hot_keys(edits, ["form_id"], max_group_rows),
        carry=["value_json"],
    )
    return ordered.selectExpr(
        "edit_id",
        *ANSWER_KEYS,
        "int(position) AS revision",
        "value_json",
        "previous.value_json AS previous_value_json",
        "edited_at AS valid_from",
        "next.edited_at AS valid_to",
        "next IS NULL AS is_current",
    )


def compute_progress(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the fraction of questions edited per form. Clearing an answer counts as an edit."""
    counts = _summarize_form_edits(edits, questions).selectExpr(
        "form_id",
        "template_id",
        "bigint(zeroifnull(array_size(question_keys))) AS question_count",
        "bigint(zeroifnull(array_size(touched_keys))) AS touched_count",
    )
    return counts.selectExpr(
        "*",
        "try_divide(touched_count, question_count) AS completion",
        "int(round(try_divide(100 * touched_count, question_count))) AS completion_pct",
    )


def compute_drop_off(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Count, per question, its template's forms, those that edited it and those that stopped at it."""
    form_questions = _summarize_form_edits(edits, questions).selectExpr(
        "*", "explode(question_keys) question_key"
    )
    counts = form_questions.groupBy("template_id", "question_key").agg(
        count("*").alias("forms"),
        expr("count_if(array_contains(touched_keys, question_key)) AS forms_touched"),
        expr("count_if(last_key = question_key) AS forms_stopped"),
    )
    return questions.join(counts, ["template_id", "question_key"], "left").selectExpr(
        "template_id",
        "question_key",
        "ordinal",
        "zeroifnull(forms) AS forms",
        "zeroifnull(forms_touched) AS forms_touched",
        "zeroifnull(forms_stopped) AS forms_stopped",
        "try_divide(forms_stopped, forms_touched) AS stop_rate",
    )


def build_submission_requests(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Build one row per form, with an answer slot for every question and the request ``body``.

    Forms with an unknown template are dropped.
    """
    answers = _with_typed_answer(_with_known_key(get_latest_edits(edits), questions))
    forms = answers.groupBy("form_id").agg(
        F.max(struct(*EDIT_ORDER, "template_id", "respondent_id")).alias("top"),
        expr("collect_list(nvl2(known_key, struct(known_key, slot), NULL)) AS entries"),
    )
    slots_expr = """transform(question_keys, key -> struct(
        key AS question_key, nvl(filled[key].value_kind, 'none') AS value_kind,
        filled[key].answer_text, filled[key].answer_numeric, filled[key].answer_json))"""
    body_expr = f"""struct(template_id, respondent_id, '{DEFAULT_CHANNEL}' AS channel,
        transform(slots, slot -> struct(slot.question_key, slot.answer_text, slot.answer_numeric,
            parse_json(slot.answer_json) AS answer_json)) AS answers)"""
    return (
        forms.selectExpr("form_id", "top.*", "map_from_entries(entries) AS filled")
        .join(_collect_template_question_keys(questions), "template_id")
        .withColumn("slots", expr(slots_expr))
        .withColumn("body", to_json(expr(body_expr), {"ignoreNullFields": "false"}))
        .select("form_id", "template_id", "respondent_id", "slots", "body")
    )


def _with_typed_answer(answers: DataFrame) -> DataFrame:
    """Map each value to an answer field based on its JSON type, not the question type."""
    slot_expr = """struct(
        CASE WHEN kind = 'string' THEN 'text' WHEN kind IN ('number', 'boolean', 'list') THEN kind
            END AS value_kind,
        if(kind = 'string', string(value), NULL) AS answer_text,
        if(kind = 'number', double(value), NULL) AS answer_numeric,
        if(kind IN ('boolean', 'list'), '{"value":' || string(value) || '}', NULL) AS answer_json)"""
    return (
        variants.with_parsed(answers, "value", "value_json")
        .withColumn("kind", variants.kind(col("value")))
        .withColumn("slot", evaluate_once(expr(slot_expr)))
    )


def _collect_template_question_keys(questions: DataFrame) -> DataFrame:
    sorted_questions = sort_array(collect_list(struct("ordinal", "question_key")))
    return questions.groupBy("template_id").agg(
        sorted_questions.question_key.alias("question_keys")
    )


def _with_known_key(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``known_key``: the edit's question key if any template defines it, otherwise null.

    Collecting only known keys bounds a form's row size by the number of questions, not of edits.
    """
    known_keys = questions.selectExpr("question_key AS known_key").distinct()
    return edits.join(known_keys, expr("question_key = known_key"), "left")


def _summarize_form_edits(edits: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one row per form with the template of its latest edit and its edited questions."""
    forms = (
        _with_known_key(edits, questions)
        .groupBy("form_id")
        .agg(
            F.max(struct(*EDIT_ORDER, "template_id", "question_key")).alias("top"),
            collect_set("known_key").alias("edited_keys"),
        )
        .selectExpr(
            "form_id", "top.template_id", "top.question_key AS last_key", "edited_keys"
        )
    )
    return forms.join(
        _collect_template_question_keys(questions), "template_id", "left"
    ).withColumn("touched_keys", array_intersect("question_keys", "edited_keys"))
