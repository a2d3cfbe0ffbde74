"""Publish each submission's events idempotently, reading the topic back only for recovery.

A state table tracks published submissions. While a publish is in progress, its submission id
range is marked as in doubt. A failure leaves the marker behind, and only batches that overlap
a marked range are deduplicated against the topic, so that just the missing events are sent.
"""

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formlake.functions.keys import ulid_time
from formlake.operators.joins import null_safe_anti_join
from formlake.operators.payloads import PAYLOAD_EXPR
from formlake.sources.folders import Folder
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topic


class SubmissionIds(NamedTuple):
    """A DataFrame of submission ids, with their minimum and maximum."""

    rows: DataFrame
    lowest: str | None
    highest: str | None


def get_submission_ids(submissions_df: DataFrame) -> SubmissionIds:
    """Select the submission ids and compute their minimum and maximum in a single pass."""
    ids_df = submissions_df.select("submission_id")
    return SubmissionIds(
        ids_df, *ids_df.agg(F.min("submission_id"), F.max("submission_id")).first()
    )


def publish_once(
    lake: Lakehouse,
    topic: Topic,
    submissions_df: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    ids: SubmissionIds | None = None,
) -> None:
    """Publish the messages from ``encode(submissions_df)`` that the topic hasn't received yet.

    Pass precomputed submission ``ids`` to avoid recomputing them for each topic.
    """
    table_name = f"state.published_{sha256(topic.name.encode()).hexdigest()[:12]}"
    state_table = lake.by_period(
        table_name, ["submission_id"], ulid_time("submission_id")
    )
    pending_df = state_table.lacking(submissions_df)
    pending_ids_df, min_id, max_id = (
        ids if ids and pending_df is submissions_df else get_submission_ids(pending_df)
    )
    if min_id is None:
        return
    in_doubt_dir = state_table.journal / "in_doubt"
    if not state_table.exists() and topic.exists(lake.spark):
        _mark_existing_messages_in_doubt(topic.read(lake.spark), in_doubt_dir)

    messages_df = encode(pending_df)
    markers = in_doubt_dir.names()
    batch_marker = f"{min_id}-{max_id}"
    if any(
        low <= max_id and min_id <= high
        for low, high in (marker.split("-") for marker in markers)
    ):
        published_df = _with_event_keys(topic.read(lake.spark)).filter(
            col("submission_id").between(min_id, max_id)
        )
        messages_df = null_safe_anti_join(
            _with_event_keys(messages_df),
            published_df,
            ["submission_id", "question_key"],
        )
    (in_doubt_dir / batch_marker).create()
    topic.publish(messages_df)
    state_table.append_new(pending_ids_df)
    if batch_marker not in markers:
        (in_doubt_dir / batch_marker).remove()


def _mark_existing_messages_in_doubt(
    messages_df: DataFrame, in_doubt_dir: Folder
) -> None:
    """Create an in-doubt marker for the messages that predate this lakehouse's first publish to the topic."""
    keyed_df = _with_event_keys(messages_df).filter(
        ulid_time("submission_id").isNotNull()
    )
    min_id, max_id = keyed_df.agg(
        F.min("submission_id"), F.max("submission_id")
    ).first()
    if min_id:
        (in_doubt_dir / f"{min_id}-{max_id}").create()


def _with_event_keys(messages_df: DataFrame) -> DataFrame:
    """Add the deduplication key columns. ``question_key`` is null for submission-level events."""
    return messages_df.selectExpr(
        "*",
        "string(message_key) AS submission_id",
        f"get_json_object({PAYLOAD_EXPR}, '$.question_key') AS question_key",
    )
