"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from formlake.llm.arrays import rebatch_by_key
from formlake.llm.embeddings import PivotIndexConfig, embedding_duplicate_groups
from formlake.llm.pivots import as_matrix, quantize_vectors, cosine_similarities
from tests.llm.corpora import (
    collect_by_key,
    compute_expected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """For each input vector, return a random unit vector with exactly the given cosine similarity to it."""
    vectors, noise = normalize_vectors(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def collect_duplicate_groups(spark, rows, **kwargs):
    groups_df = embedding_duplicate_groups(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).checkpoint()),
        **kwargs,
    )
    return collect_by_key(groups_df, "n_links", "component_id", "kept")


def brute_force_clusters(vectors, threshold=0.93):
    unit_vectors = normalize_vectors(vectors)
    adjacency = [
        np.flatnonzero(unit_vectors @ vector >= threshold).tolist()
        for vector in unit_vectors
    ]
    component_ids = compute_expected_components(
        range(len(unit_vectors)),
        (
            (key, neighbor)
            for key, neighbors in enumerate(adjacency)
            for neighbor in neighbors
        ),
    )
    return {
        key: (len(adjacency[key]) - 1, component_ids[key], component_ids[key] == key)
        for key in component_ids
    }


def make_partly_similar_vectors(rng, count, min_cosine, max_cosine):
    """Generate vectors where a third have pairwise similarity of about ``min_cosine`` to ``max_cosine`` and the rest are random."""
    centroids = rng.normal(size=(1, 64)).repeat(count // 3, 0)
    cluster = rotate_to_cosine(
        rng, centroids, rng.uniform(min_cosine, max_cosine, (len(centroids), 1)) ** 0.5
    )
    return np.vstack([cluster, rng.normal(size=(count - len(cluster), 64))])


@pytest.mark.parametrize("block_vectors", [1024, 40])
def test_links_and_groups_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(300, 32))
    centroid = rng.normal(size=(1, 32))
    dense_cluster = [
        rotate_to_cosine(rng, centroid.repeat(count, 0), cosine)
        for count, cosine in ((50, 1), (150, 0.995), (30, 0.96))
    ]
    vectors = np.vstack(
        [
            background,
            7 * rotate_to_cosine(rng, background[:40], 0.98),
            rotate_to_cosine(rng, background[40:80], 0.92),
            *dense_cluster,
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    component_ids = compute_expected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = list(zip(component_ids, vectors.tolist(), labels.tolist()))
    actual = collect_duplicate_groups(
        spark, rows, index=PivotIndexConfig(block_vectors=block_vectors)
    )
    assert actual == {
        key: (adjacency[key].sum() - 1, component_ids[key], component_ids[key] == key)
        for key in component_ids
    }


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(1)
    positives, negatives = rng.normal(size=(2, 2000, 64))
    vectors = np.vstack(
        [
            positives,
            rotate_to_cosine(rng, positives, 0.930001),
            negatives,
            rotate_to_cosine(rng, negatives, 0.929999),
        ]
    )
    actual = collect_duplicate_groups(
        spark, [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
    )
    assert (
        np.mean([actual[key + 2000] == (1, key, False) for key in range(2000)]) >= 0.98
    )
    assert all(actual[key] == (0, key, True) for key in range(4000, 8000))


@pytest.mark.parametrize("count", [3000, 12_000])
def test_finds_all_links_in_large_diffuse_cluster(spark, count):
    vectors = make_partly_similar_vectors(np.random.default_rng(3), count, 0.86, 0.90)
    assert collect_duplicate_groups(
        spark, [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
    ) == brute_force_clusters(vectors)


def test_links_all_pairs_at_threshold_inside_and_outside_diffuse_cluster(spark):
    rng = np.random.default_rng(4)
    originals = make_partly_similar_vectors(rng, 3000, 0.70, 0.80)
    vectors = np.vstack([originals, rotate_to_cosine(rng, originals, 0.930001)])
    assert collect_duplicate_groups(
        spark, [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
    ) == brute_force_clusters(vectors)


@pytest.mark.parametrize("threshold", [0.5, 0.93, 0.999])
def test_finds_links_across_cell_boundaries_in_low_dimensions(spark, threshold):
    rng = np.random.default_rng(5)
    rows = []
    expected = {}
    for dim in (2, 3, 5):
        vectors, id_offset = rng.normal(size=(500, dim)), len(rows)
        rows += [
            (key, vector, 0) for key, vector in enumerate(vectors.tolist(), id_offset)
        ]
        for key, (n_links, component_id, kept) in brute_force_clusters(
            vectors, threshold
        ).items():
            expected[id_offset + key] = n_links, id_offset + component_id, kept
    assert (
        collect_duplicate_groups(
            spark, rows, threshold=threshold, index=PivotIndexConfig(block_vectors=40)
        )
        == expected
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    rows = [(key, vector, 1) for key, vector in enumerate(edge_case_vectors, 10)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    singletons = {key: (0, key, True) for key in (4, 5, 6, *range(10, 23))}
    assert collect_duplicate_groups(spark, rows) == {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        **singletons,
    }


def test_counts_each_link_once_in_dense_cluster_near_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rotate_to_cosine(rng, rng.normal(size=(1, 32)).repeat(200, 0), 0.93**0.5)
    adjacency = vectors @ vectors.T >= 0.93
    assert 0.3 < adjacency.mean() < 0.7
    index_config = PivotIndexConfig(max_pivots=3, block_vectors=50)
    actual = collect_duplicate_groups(
        spark,
        [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        index=index_config,
    )
    assert [actual[key][0] for key in range(200)] == (
        adjacency.sum(axis=1) - 1
    ).tolist()


@pytest.mark.parametrize("width", [1, 2, 64, 1000])
def test_quantized_cosine_error_is_within_bounds(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy((200, width)) * 10.0 ** rng.integers(
        -290, 290, (200, 1)
    )
    codes, error_bounds = quantize_vectors(pa.array(vectors.tolist()))
    cosine_errors = np.abs(
        cosine_similarities(as_matrix(codes), as_matrix(codes))
        - cosine_similarities(vectors, vectors)
    )
    assert (cosine_errors <= np.add.outer(error_bounds, error_bounds)).all()


def test_rebatch_by_key_merges_groups_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(list(keys), pa.string())})
        for keys in ("aab", "", "bb", "bcd")
    ]
    assert [
        "".join(group["key"].to_pylist()) for group in rebatch_by_key(batches, "key")
    ] == ["aa", "bbbb", "c", "d"]
