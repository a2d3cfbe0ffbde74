"""Find duplicate submissions caused by retried requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from formlake.functions.times import seconds_between
from formlake.operators.ordering import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    with_adjacent_rows,
)

RESEND_WINDOW = timedelta(seconds=60)

# xxhash64 skips nulls, so each nullable value is preceded by a null flag.
_RESPONSE_HASH_INPUTS = """question_key, isnull(answer_text), answer_text,
    isnull(answer_numeric), answer_numeric, isnull(answer_json), answer_json"""


def find_duplicate_submissions(
    submissions: DataFrame,
    responses: DataFrame,
    max_gap: timedelta = RESEND_WINDOW,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return submissions within ``max_gap`` of a prior one with the same respondent, template and responses.

    Response sets are compared by size and a 128-bit fingerprint, the XOR of the individual response
    hashes, which allows partial aggregation before the shuffle.
    """
    fingerprints = responses.groupBy("submission_id").agg(
        count("*").alias("size"),
        expr(f"bit_xor(xxhash64(1, {_RESPONSE_HASH_INPUTS})) AS high_bits"),
        expr(f"bit_xor(xxhash64(2, {_RESPONSE_HASH_INPUTS})) AS low_bits"),
    )
    group_keys = ["respondent_id", "template_id"]
    fingerprint_columns = ["size", "high_bits", "low_bits"]
    ordered = with_adjacent_rows(
        submissions.select("submission_id", "submitted_at", *group_keys)
        .join(fingerprints, "submission_id", "left")
        .fillna(0, fingerprint_columns),
        keys=group_keys + fingerprint_columns,
        order=["submitted_at", "submission_id"],
        crowded=find_hot_keys(submissions, group_keys, max_group_rows),
    )
    return ordered.select(
        "submission_id",
        expr("previous.submission_id AS previous_submission_id"),
        *group_keys,
        seconds_between("previous.submitted_at", "submitted_at").alias("gap_seconds"),
    ).filter(col("gap_seconds") <= max_gap.total_seconds())
