"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from formlake.llm.sketches import (
    EMPTY_BIN,
    fast_sketches,
    intersection_sizes,
    shingle_sets,
)
from formlake.llm.tiles import assign_tiles
from tests.llm.corpora import (
    collect_by_key,
    create_documents_df,
    replace_random_words,
    compute_expected_components,
    generate_text,
)


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_clusters(texts, shingle_size):
    shingles = {key: get_shingles(text, shingle_size) for key, text in texts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = compute_expected_components(shingles, edges)
    return {
        key: (len(shingles[key]), component_ids[key], component_ids[key] == key)
        for key in shingles
    }


def corpus():
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 30_000)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *(replace_random_words(base_text, seed % 6, seed) for seed in range(120)),
        *(f"{base_text} {generate_text(seed, 20 + seed)}" for seed in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(generate_text(seed, 60) for seed in range(100, 130)),
        *(
            long_text,
            replace_random_words(long_text, 200, 1),
            long_text[: len(long_text) // 2],
            base_text.upper(),
            base_text.replace(" ", "\t\r\n\x0b"),
        ),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "two one",
            "É",
            "é",
            "a b",
            "x" * 50 + "a",
            "x" * 50 + "b",
        ),
        *("a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"),
    ]
    return [((i * 37) % 1009 - 500, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block_documents", [400, 6])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_documents):
    config = SimilarityConfig(shingle_words=4, block_documents=block_documents)
    groups_df = near_duplicate_groups(create_documents_df(spark, corpus()), config)
    assert collect_by_key(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(corpus(), 4)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 200)
    docs = create_documents_df(
        spark,
        [
            (5, text),
            (3, replace_random_words(text, 1, 0)),
            (3, replace_random_words(text, 1, 0)),
            (8, None),
            (None, "lost"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_key(deduplicated_df, "text", "kept") == {
        3: (replace_random_words(text, 1, 0), "mine"),
        8: (None, "mine"),
    }


@pytest.mark.parametrize("size", [1, 5, 40, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(60):
        union = rng.integers(0, 2**63, 5 * size).astype(np.uint64)
        sketches = fast_sketches([union, union[size:], union[:1]], 200)
        assert (sketches != EMPTY_BIN).all()
        estimates.append((sketches[0] == sketches[1]).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 1.3 * (0.8 * 0.2 / 200) ** 0.5


def test_sketches_are_independent_of_batching():
    sets = shingle_sets(
        pa.array([generate_text(1, 500), "tiny", "", generate_text(2, 30)]), 5
    )
    assert (
        fast_sketches(sets, 64)
        == np.vstack([fast_sketches([shingles], 64) for shingles in sets])
    ).all()


def test_intersection_sizes_are_summed_across_chunks(monkeypatch):
    monkeypatch.setattr("formlake.llm.sketches.MATRIX_CELLS", 12)
    sets = [np.arange(start, start + 30, dtype=np.uint64) for start in (0, 10, 35)]
    assert intersection_sizes(sets)[np.triu_indices(3, 1)].tolist() == [20, 0, 5]


def test_tiles_cover_each_candidate_pair_once_and_skip_pairs_within_large_clique(spark):
    rows = [(0, key, 1, 7 if key < 200 else None) for key in range(230)] + [
        (1, 1, 1, 7),
        (1, 2, 1, 7),
    ]
    members_df = spark.createDataFrame(
        rows, "group long, id long, weight long, clique long"
    )
    assignments_by_tile = {}
    for assignment in assign_tiles(members_df, "id", 10).collect():
        assignments_by_tile.setdefault(assignment.tile, []).append(assignment)
    compared_pairs = [
        (tile.group, *sorted((left.id, right.id)))
        for tile, assignments in assignments_by_tile.items()
        for left, right in combinations(assignments, 2)
        if {left.block, right.block} == {tile.low, tile.high}
    ]
    assert sorted(compared_pairs) == [
        (0, a, b) for a, b in combinations(range(230), 2) if b >= 200
    ] + [(1, 1, 2)]
    assert max(map(len, assignments_by_tile.values())) <= 40
