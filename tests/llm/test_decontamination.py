"""Test containment search against a brute-force comparison of every document and benchmark item."""

import re
from collections import Counter

import pytest

from formlake.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpora import (
    collect_by_key,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

PREAMBLE = "which of the following statements is true about"
BENCHMARK_ITEMS = [
    *(
        (size, generate_text(f"item {size}", size))
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ),
    *(
        (100 + index, f"{PREAMBLE} {generate_text(index + 0.5, 4)}")
        for index in range(20)
    ),
    *(
        (None, generate_text("nameless", 12)),
        (14, generate_text("namesake", 12)),
        (9, generate_text("item 9", 9)),
        (1, None),
        (2, "?!"),
    ),
]


def get_shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def find_contamination_brute_force(texts, threshold):
    expected = Counter()
    doc_shingles = {
        (doc_id, width): get_shingles(text, width)
        for doc_id, text in texts
        for width in (3, 5)
    }
    for item_id, item_text in set(BENCHMARK_ITEMS):
        width = min(len((item_text or "").split()), 5)
        if item_shingles := get_shingles(item_text, max(width, 1)):
            overlap_counts = {
                doc_id: len(item_shingles & doc_shingles[doc_id, width])
                for doc_id, _ in texts
            }
            expected.update(
                (doc_id, item_id, n, len(item_shingles))
                for doc_id, n in overlap_counts.items()
                if n / len(item_shingles) >= threshold
            )
    return expected


@pytest.mark.parametrize("threshold, max_broadcast_rows", [(0.8, 1_000_000), (0.5, 0)])
def test_find_benchmark_items_matches_brute_force(
    spark, monkeypatch, threshold, max_broadcast_rows
):
    monkeypatch.setattr("formlake.llm.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [text for _, text in BENCHMARK_ITEMS if text and text != "?!"]
    passages = [
        *items,
        *(replace_random_words(item, 1, seed) for item in items for seed in range(3)),
    ]
    passages += [
        " ".join(item.split()[offset:]) for item in items for offset in (1, 2, 3, 7)
    ]
    texts = [
        f"{generate_text(index, 30)} {passage} {generate_text(-index - 0.1, 30)}"
        for index, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_text('long', 60_000)}\n{items[4].upper().replace(' ', ',  ')}!"
    ]
    texts += [" ".join(items * 2), PREAMBLE, "", None]
    texts = list(enumerate(texts))

    benchmark = with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").checkpoint()
    )
    matches = find_benchmark_items(
        create_documents_df(spark, texts + texts[:5]),
        benchmark,
        ContainmentConfig(threshold=threshold),
    )
    assert Counter(
        row[:4] for row in matches.collect()
    ) == find_contamination_brute_force(texts, threshold)


@pytest.mark.parametrize(
    "items, kept", [(BENCHMARK_ITEMS[4:5], {2, 3}), ([], {1, 2, 3})]
)
def test_drop_contaminated_preserves_clean_documents(spark, items, kept):
    docs = create_documents_df(
        spark,
        [
            (1, f"so {BENCHMARK_ITEMS[4][1]}."),
            (2, generate_text(2, 40)),
            (3, None),
            (None, "nameless"),
        ],
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert clean_docs.columns == docs.columns
    assert collect_by_key(clean_docs, "hash") == dict.fromkeys(kept, ("mine",))
