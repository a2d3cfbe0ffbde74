"""Tests for the shared DataFrame helpers, above and below the broadcast threshold."""

import pytest

from formlake.llm import frames
from tests.llm.corpora import collect_by_key, create_documents_df, get_physical_plan


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_deduplicate_keeps_max_row_per_key(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None), (None, "d")]
    )
    deduplicated_df = frames.deduplicate_by_key(docs, "doc_id")
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and "hashpartitioning" not in get_physical_plan(deduplicated_df)
    )
    assert collect_by_key(deduplicated_df, "text", "row") == {
        1: ("b", "mine"),
        2: ("c", "mine"),
        3: (None, "mine"),
    }


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = [
        get_physical_plan(
            session.range(9).join(frames.broadcast_if_small(session.range(n)), "id")
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        frames.bounded_sample(spark.range(5000, numPartitions=n), "id", 40).collect()
        for n in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
