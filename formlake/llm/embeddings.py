"""Group near-duplicate embeddings using an exact pivot-based inverted index.

Each vector belongs to the Voronoi *cell* of its nearest pivot, and cells are grouped into inverted
lists. A vector is assigned to its own cell's list (its primary list) and replicated as a *guest* to
every earlier list with a cell boundary within the threshold angle. Each matching pair is therefore
compared exactly once, in the earlier of its primary lists, even if many pivots are nearly equidistant.

Pivots are sampled from the data, so a large duplicate cluster contains one. The vectors within half
the threshold angle of a pivot, its *core*, all match by the triangle inequality. Their links are
counted without pairwise comparison, which keeps the cost of such a cluster linear.

Lists store int8-quantized *codes*, each with a bound on the cosine error caused by quantization.
These resolve almost every candidate pair. Full-precision vectors are fetched only for pairs within
the error bound of the threshold, so the result matches a double-precision comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from formlake.llm.arrays import rebatch_by_key
from formlake.llm.frames import bounded_sample, broadcast_if_small, deduplicate_by_key
from formlake.llm.pivots import (
    as_matrix,
    quantize_vectors,
    find_candidate_cells,
    cosine_similarities,
    normalize_vectors,
    assign_inverted_lists,
    iter_row_chunks,
    sort_pivots_by_density,
    select_diverse_pivots,
)
from formlake.llm.tiles import assign_tiles, local_connected_components
from formlake.operators.components import connected_components
from formlake.session import materialize

# Prevents rounding errors from assigning a vector to a core that it lies just outside of.
CORE_MARGIN = 1e-9
# Clique id shared by a list's guest vectors, which are compared with each other in another list.
GUEST_CLIQUE = -1
TILE_ASSIGNMENT_COLUMNS = "tile", "block", "clique", "vec_id"
SEARCH_RESULT_SCHEMA = "n_links long, least long, in_doubt boolean"


@dataclass(frozen=True)
class PivotIndexConfig:
    """Sizing options for the pivot index.

    Pivots come from a sample of ``4 * sqrt(row count)`` rows, capped at ``max_pivots``, and are the
    only vectors broadcast. Lists longer than ``block_vectors`` are searched in tiles. Both settings
    affect performance only, never the result.
    """

    max_pivots: int = 16_384
    block_vectors: int = 1024


def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` per ``vec_id``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension and their cosine
    similarity is at least ``threshold``. Rows with a null label are never linked, nor are vectors
    that are null, empty or zero or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the greatest row, and rows with a null id are dropped.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "label", "embedding"), "vec_id"
    )
    labelled = vectors.filter("label IS NOT NULL")
    indexed = materialize(_index_vectors(labelled, threshold, index))
    links = materialize(
        _inverted_list_links(indexed, threshold, index).unionByName(
            _core_links(indexed)
        )
    )
    roots = connected_components(
        links.filter("least < vec_id").selectExpr("vec_id AS high", "least AS low")
    )
    return (
        vectors.join(
            links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")),
            "vec_id",
            "left",
        )
        .join(roots, expr("vec_id = node"), "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots and, for each, the fraction of vectors in the preceding cells.

    Most cells are candidates for an outlier far from every pivot. Pivots with many neighbours within
    twice the threshold angle are sorted last, so that outliers are not replicated to their lists.
    """
    sample_size = min(ceil(4 * sqrt(vectors.count())), index.max_pivots)
    sample = (
        bounded_sample(vectors, "vec_id", sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    return sort_pivots_by_density(
        select_diverse_pivots(sample, threshold), sample, 2 * threshold**2 - 1
    )


def _index_vectors(
    vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return valid vectors with ``lists`` (primary last), quantized ``code``, ``error`` and ``clique`` (core id)."""
    pivots, cumulative_shares = _choose_pivots(vectors, threshold, index)
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    (n_pivots, dim), core_cosine = pivots.shape, sqrt((1 + threshold) / 2) + CORE_MARGIN

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[rows]
            for source in batches
            for rows in iter_row_chunks(len(source), max(n_pivots, dim))
        ):
            valid_indices, unit_vectors = normalize_vectors(batch["embedding"], dim)
            batch = batch.take(valid_indices)
            nearest, max_cosine, candidate_cells = find_candidate_cells(
                unit_vectors, broadcast_pivots.value, threshold
            )
            candidate_cells &= np.arange(n_pivots) <= nearest[:, None]
            codes, errors = quantize_vectors(batch["embedding"])
            yield (
                batch.append_column(
                    "lists",
                    assign_inverted_lists(
                        candidate_cells, cumulative_shares, batch["n_lists"].to_numpy()
                    ),
                )
                .append_column(
                    "clique",
                    pa.array(nearest, pa.int32(), mask=max_cosine < core_cosine),
                )
                .append_column("code", codes)
                .append_column("error", pa.array(errors))
            )

    list_counts = vectors.groupBy("label").agg(
        F.ceil(count("*") / index.block_vectors).alias("n_lists")
    )
    large_labels = broadcast_if_small(materialize(list_counts.filter("n_lists > 1")))
    with_counts = vectors.join(large_labels, "label", "left").fillna({"n_lists": 1})
    index_schema = "lists array<int>, clique int, code array<tinyint>, error double"
    indexed = with_counts.mapInArrow(
        index_batches, f"{with_counts.schema.toDDL()}, {index_schema}"
    ).drop("n_lists")
    return indexed.withColumn(
        "space", struct("label", size("embedding").alias("width"))
    ).drop("label")


def _core_links(indexed: DataFrame) -> DataFrame:
    """Link all vectors within each core. Materializing the aggregate lets Spark split a skewed join key."""
    cores = materialize(
        indexed.filter("clique IS NOT NULL")
        .groupBy("space", "clique")
        .agg((count("*") - 1).alias("n_links"), F.min("vec_id").alias("least"))
        .filter("n_links > 0")
    )
    return indexed.join(cores, ["space", "clique"]).select("vec_id", "n_links", "least")


def _inverted_list_links(
    indexed: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return the link count and minimum connected id for each linked vector in each tile."""
    postings = (
        indexed.withColumn("own", element_at("lists", -1))
        .withColumn("list", explode("lists"))
        .withColumn(
            "clique",
            when(col("list") == col("own"), col("clique")).otherwise(GUEST_CLIQUE),
        )
        .withColumns({"group": struct("space", "list"), "weight": lit(1)})
        .drop("space", "own", "list", "lists", "embedding")
    )
    quantized_results = materialize(
        _search_tiles(assign_tiles(postings, "vec_id", index.block_vectors), threshold)
    )
    ambiguous = broadcast_if_small(
        quantized_results.filter("in_doubt").select(*TILE_ASSIGNMENT_COLUMNS)
    )
    exact_results = _search_tiles(
        indexed.drop("space", "lists", "clique").join(ambiguous, "vec_id"), threshold
    )
    return (
        quantized_results.union(exact_results)
        .filter("n_links > 0")
        .select("vec_id", "n_links", "least")
    )


def _search_tiles(assignments: DataFrame, threshold: float) -> DataFrame:
    """Stream the tiles through ``_search_tile``. Most are small, so many share an Arrow batch."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_key(batches, "name"):
            yield from _search_tile(tile, threshold)

    return (
        assignments.repartition("tile")
        .withColumn("name", col("tile").cast("string"))
        .sortWithinPartitions(xxhash64("name"), "name", "vec_id")
        .mapInArrow(
            search_partition,
            f"{assignments.select(*TILE_ASSIGNMENT_COLUMNS).schema.toNullable().toDDL()}, {SEARCH_RESULT_SCHEMA}",
        )
    )


def _search_tile(batch: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """Link pairs confirmed by their quantized codes, and flag rows in ambiguous pairs as ``in_doubt``.

    A batch with an ``embedding`` column is the second pass, which links only the ambiguous pairs.
    Products of codes are exact, so both passes agree on which pairs are ambiguous.
    """
    left, right, candidates = _find_candidate_pairs(batch)
    if not len(left):
        return
    codes = as_matrix(batch["code"])
    errors = batch["error"].to_numpy()
    margin = cosine_similarities(codes[left], codes[right]) - threshold
    error_bound = np.add.outer(errors[left], errors[right])
    candidates &= margin >= -error_bound
    if not candidates.any():
        return
    linked = candidates & (margin > error_bound)
    ambiguous = candidates & (margin <= error_bound)
    if "embedding" in batch.column_names:
        vectors = as_matrix(batch["embedding"])
        linked = ambiguous & (
            cosine_similarities(vectors[left], vectors[right]) >= threshold
        )

    needs_recheck = np.zeros(len(batch), bool)
    pairs = np.nonzero(linked)
    needs_recheck[left[ambiguous.any(axis=1)]] = needs_recheck[
        right[ambiguous.any(axis=0)]
    ] = True
    left, right = left[pairs[0]], right[pairs[1]]
    n_links = np.bincount(np.concatenate([left, right]), minlength=len(batch))
    if (output_mask := needs_recheck | (n_links > 0)).any():
        root_ids = batch["vec_id"].take(
            local_connected_components(len(batch), left, right)
        )
        results = {"n_links": n_links, "least": root_ids, "in_doubt": needs_recheck}
        yield pa.record_batch(
            {name: batch[name] for name in TILE_ASSIGNMENT_COLUMNS} | results
        ).filter(output_mask)


def _find_candidate_pairs(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices for a tile's two blocks and a mask that excludes same-core and guest-guest pairs."""
    low = batch["tile"][0]["low"].as_py()
    high = batch["tile"][0]["high"].as_py()
    blocks = batch["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    cliques = batch["clique"].to_numpy(zero_copy_only=False)
    # Null cliques become NaN, and NaN != NaN, so rows without a clique remain candidates.
    candidates = np.not_equal.outer(cliques[left], cliques[right])
    if low == high:
        candidates &= np.less.outer(left, right)
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    return left[left_mask], right[right_mask], candidates[left_mask][:, right_mask]
