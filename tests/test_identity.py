"""Test respondent identity resolution and PII tokenization."""

import hmac
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from formlake.operators.linking import connected_components
from formlake.plans import dimensions
from tests.support import rules
from tests.support.compare import assert_rows_equal
from tests.support.restarts import get_local_root

# Dummy secret, for tests only.
SECRET = "not a real secret"


def get_contact(submission):
    value = rules.get_json_field(submission.metadata_json, "contact")
    return value if isinstance(value, str) else None


def test_links_respondents_by_normalized_id_or_contact(spark, data):
    ids_by_match_key = defaultdict(set)
    for submission in data["submissions"]:
        for key_type, value in enumerate(
            [submission.respondent_id, get_contact(submission) or ""]
        ):
            if value.strip(" "):
                ids_by_match_key[key_type, value.strip(" ").lower()].add(
                    submission.respondent_id
                )
    groups_by_id = {
        row.respondent_id: {row.respondent_id} for row in data["submissions"]
    }
    for linked_ids in ids_by_match_key.values():
        group = set().union(
            *(groups_by_id[respondent_id] for respondent_id in linked_ids)
        )
        groups_by_id.update(dict.fromkeys(group, group))
    assert_rows_equal(
        dimensions.link_respondent_ids(spark, data.path),
        [
            (respondent_id, min(group), len(group))
            for respondent_id, group in groups_by_id.items()
        ],
        "respondent_id string, canonical_id string, group_size bigint",
    )


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled = random.Random(1).sample(range(1000, 2000), 1000)
    star_edges = [(2999, leaf) for leaf in range(2000, 2999)]
    edges = [*pairwise(range(1000)), *pairwise(shuffled), *star_edges]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low int, high int"
    )
    expected = [(node, node // 1000 * 1000) for node in range(3000) if node % 1000]
    assert_rows_equal(connected_components(edges_df), expected)


def compute_hmac_token(column, value):
    key = hmac.digest(SECRET.encode(), column.encode(), "sha256")
    return None if value is None else hmac.digest(key, value.encode(), "sha256").hex()


def test_tokenizes_pii_with_hmac_and_writes_lookup(spark, data, lake):
    submissions = data["submissions"]
    assert_rows_equal(
        dimensions.tokenize_personal_data(spark, data.path, lake=lake, secret=SECRET),
        [
            row.pick("submission_id", "template_id", "submitted_at", "channel")
            + (
                compute_hmac_token("respondent_id", row.respondent_id),
                get_contact(row) is not None,
            )
            + (compute_hmac_token("contact", get_contact(row)),)
            for row in submissions
        ],
        """submission_id string, template_id string, submitted_at timestamp, channel string,
        respondent_token string, has_contact boolean, contact_token string""",
    )
    pii_values = {("respondent_id", row.respondent_id) for row in submissions}
    pii_values |= {("contact", get_contact(row)) for row in submissions} - {
        ("contact", None)
    }
    assert_rows_equal(
        lake.table(dimensions.TOKEN_LOOKUP).read(),
        [
            (column, compute_hmac_token(column, value), value)
            for column, value in pii_values
        ],
    )
    files = [file for file in get_local_root(lake).rglob("*") if file.is_file()]
    assert not any(SECRET.encode() in file.read_bytes() for file in files)


def test_persistent_lakehouse_requires_explicit_secret(spark, empty, lake):
    with pytest.raises(ValueError, match="secret"):
        dimensions.tokenize_personal_data(spark, empty.path, lake=lake)
