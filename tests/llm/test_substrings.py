"""Tests for repeated passage removal against a brute-force index of all word n-grams."""

import pyarrow as pa
import pytest

from formlake.llm import substrings
from formlake.llm.frames import select_unique_documents
from formlake.llm.substrings import remove_repeated_passages
from formlake.session import overridden
from tests.llm.corpora import (
    collect_by_key,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_repeated_spans(texts, window):
    first_doc_by_ngram, expected = {}, {}
    for doc_id, text in sorted(texts):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        expected[doc_id] = (
            len(words),
            sorted(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )
    return expected


def corpus():
    passage = generate_text("passage", 60)
    common_phrase = generate_text("line", 9)
    long_text = generate_text("long", 40_000)
    texts = [
        *(
            f"{generate_text(seed, seed % 20)} {passage}\n{generate_text(-seed, seed % 7)}"
            for seed in range(1, 40)
        ),
        *(
            f"{generate_text(seed, 15)} {common_phrase} {generate_text(seed + 0.5, 15)}"
            for seed in range(100, 300)
        ),
        *(generate_text(seed, 300, vocabulary=2) for seed in range(12)),
        *(
            long_text,
            replace_random_words(long_text, 500, 0),
            passage.upper(),
            passage.replace(" ", "\r\n\t"),
            "la " * 500,
            "la " * 13,
        ),
        *(
            " ".join(passage.split()[:12]),
            " ".join(passage.split()[:13]),
            f"{generate_text('twice', 20)} " * 2,
        ),
        *(None, "", "  ", "één 😀 " * 9, "één 😀 " * 7 + "  \x00"),
    ]
    return [((i * 37) % 1009 - 500, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "window, bucket_bytes", [(13, 8 << 20), (13, 6000), (1, 50_000)]
)
def test_removal_matches_brute_force(spark, window, bucket_bytes):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = remove_repeated_passages(
            create_documents_df(spark, corpus()), window, bucket_bytes=bucket_bytes
        ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            [position for span in row.removed for position in range(*span)],
            row.text.encode().split(),
        )
        for row in rows
    }
    assert actual == brute_force_repeated_spans(corpus(), window)
    assert all(row.n_removed == len(actual[row.doc_id][1]) for row in rows)


def test_detects_bucket_skew_from_common_phrase(spark):
    partitioner = substrings._plan_buckets(
        select_unique_documents(create_documents_df(spark, corpus())), 13, 4, 6000
    )
    assert 0 < len(partitioner.crowded) < partitioner.buckets / 10


def test_dictionary_improves_compression_of_small_bucket_payloads(spark):
    dictionary = substrings._build_compression_dictionary(
        create_documents_df(
            spark, [(key, generate_text(key, 300)) for key in range(200)]
        ),
        200,
    )
    held_out_batch = pa.record_batch(
        {"doc_id": [1], "text": [generate_text("unseen", 5000)]}
    )
    partitioner = substrings._WindowPartitioner(13, 4, 10**7)
    bytes_with_dict, bytes_without_dict = (
        next(substrings._pack_runs_by_bucket(held_out_batch, partitioner, dict_data))[
            "packed"
        ].nbytes
        for dict_data in (dictionary, b"")
    )
    assert bytes_with_dict < 0.9 * bytes_without_dict


def test_preserves_whitespace_and_does_not_self_match_duplicate_rows(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (1, "a b c"), (2, " x\na  b c\n\ny a b"), (None, "a b c")]
    )
    assert collect_by_key(remove_repeated_passages(docs, window=3), "text") == {
        1: ("a b c",),
        2: (" x\n\n\ny a b",),
    }
