r"""Format multimodal conversations as training text, with a loss mask and attachment metadata.

A turn is rendered as ``<turn>user<body>What is this?<image></turn>`` followed by a newline. Control tokens
inside a text or role are escaped with a backslash after the opening bracket: ``<\/turn>``. Already escaped
tokens get an extra backslash, so escaping is reversible. Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
)

from formlake.llm.chat_parts import PartVisitor, TokenCounter, text_parts

TURN, BODY, END = "<turn>", "<body>", "</turn>\n"
# Matches what follows the opening bracket of a control token, escaped or not.
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:turn|body|image|audio|document|attachment)>)"
SEGMENT_TURNS = 256


def escape(text: Column) -> Column:
    """Escape all control tokens in a text."""
    return regexp_replace(text, f"<{CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"<\\{CONTROL_TOKEN_LOOKAHEAD}", "<")


class PartFlattener(PartVisitor):
    """Maps a part to its rendered text (``piece``) and attachment type (``kind``, null for text)."""

    def visit_text(self, text: Column) -> Column:
        return struct(
            escape(text).alias("piece"), lit(None).cast("string").alias("kind")
        )

    def visit_image(self, part: Column) -> Column:
        return _placeholder("image")

    def visit_audio(self, part: Column) -> Column:
        return _placeholder("audio")

    def visit_document(self, part: Column) -> Column:
        return _placeholder("document")

    def visit_other(self, part: Column) -> Column:
        return _placeholder("attachment")


def _placeholder(kind: str) -> Column:
    return struct(lit(f"<{kind}>").alias("piece"), lit(kind).alias("kind"))


def format_conversations(
    turns_df: DataFrame,
    parts_column: str | None = None,
    token_counter: TokenCounter = TokenCounter(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and either ``text`` or the array in ``parts_column``.

    Conversations are split into segments of ``segment_turns`` turn numbers to spread very long ones
    across tasks; concatenating in ``segment`` order restores the full conversation. Each segment has
    its ``formatted`` text, ``loss_spans`` over the text of ``trained_role`` (code points, end exclusive),
    ordered ``attachments`` (``start``, ``kind``, ``reference``, ``n_tokens``), and the totals ``n_turns``
    and ``n_tokens``. The token total includes expanded attachments and one token per turn marker.

    Every row counts as a turn, including duplicates; ties are broken by role, then content. Rows with
    a null turn number come last, in a null segment, and rows with a null ``conv_id`` form one
    conversation. A null role, text or parts array is treated as empty, and text is never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    normalized_df = turns_df.select(
        "conv_id",
        floor(col("turn") / segment_turns).alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        (
            coalesce(parts_column, array()) if parts_column else text_parts(col("text"))
        ).alias("parts"),
    )
    offsets_df = _with_offsets(_flatten_parts(normalized_df, token_counter))
    loss_parts = F.filter(
        "parts", lambda part: part["kind"].isNull() & (col("role") == trained_role)
    )
    attachments = F.filter("parts", lambda part: part["kind"].isNotNull())
    turn = struct(
        "start",
        "formatted",
        _select_struct_fields(loss_parts, "start", "end").alias("loss_spans"),
        _select_struct_fields(
            attachments, "start", "kind", "reference", "n_tokens"
        ).alias("attachments"),
    )
    return (
        offsets_df.groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            "conv_id",
            "segment",
            array_join("turns.formatted", "").alias("formatted"),
            flatten("turns.loss_spans").alias("loss_spans"),
            flatten("turns.attachments").alias("attachments"),
            size("turns").cast("long").alias("n_turns"),
            "n_tokens",
        )
    )


def _flatten_parts(turns_df: DataFrame, token_counter: TokenCounter) -> DataFrame:
    """Render each turn's parts, concatenate them into its ``formatted`` text and count its tokens."""

    def flatten_part(part: Column) -> Column:
        flattened = PartFlattener().visit(part).alias("flat")
        return struct(
            flattened,
            part["reference"].alias("reference"),
            token_counter.visit(part).alias("n_tokens"),
        )

    overhead_tokens = (
        token_counter.visit_text(col("role")) + len((TURN, BODY, END))
    ).cast("long")
    return turns_df.withColumns(
        {
            "parts": transform("parts", flatten_part),
            "head": concat(lit(TURN), escape(col("role")), lit(BODY)),
        }
    ).withColumns(
        {
            "formatted": concat("head", array_join("parts.flat.piece", ""), lit(END)),
            "lengths": transform("parts.flat.piece", length),
            "n_tokens": _array_sum(col("parts.n_tokens"), overhead_tokens),
        }
    )


def _with_offsets(turns_df: DataFrame) -> DataFrame:
    """Add segment-relative offsets: ``start`` for each turn, and ``start`` and ``end`` for each part."""
    preceding_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "parts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def add_part_offsets(part: Column, index: Column) -> Column:
        start = _array_sum(F.slice("lengths", 1, index), col("start") + length("head"))
        return struct(
            start.alias("start"),
            (start + col("lengths")[index]).alias("end"),
            part["flat"]["kind"].alias("kind"),
            part["reference"].alias("reference"),
            part["n_tokens"].alias("n_tokens"),
        )

    turns_df = turns_df.withColumn(
        "start", coalesce(F.sum(length("formatted")).over(preceding_window), lit(0))
    )
    return turns_df.withColumn("parts", transform("parts", add_part_offsets))


def _array_sum(values: Column, initial_value: Column) -> Column:
    return aggregate(values, initial_value, lambda acc, x: acc + x)


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda element: struct(*(element[name].alias(name) for name in names))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into each turn's ``role`` and ``text``. Placeholders stay in the text."""
    turns = regexp_extract_all(formatted, lit(f"(?s){TURN}(.*?){END}"), 1)
    return transform(
        turns,
        lambda turn: struct(
            unescape(substring_index(turn, BODY, 1)).alias("role"),
            unescape(substring_index(turn, BODY, -1)).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the spans of a loss mask."""
    span_texts = transform(
        spans,
        lambda span: unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return array_join(span_texts, "")
