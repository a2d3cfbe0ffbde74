"""Group near-duplicate documents using locality-sensitive hashing (LSH) and exact verification.

1. Sketch every document in one scan, and keep one representative per distinct shingle set.
2. Bucket documents by LSH band, and merge buckets with the same minimum document id into a group.
   Each text is then shuffled once per group rather than once per band or candidate pair.
3. Verify each group on the full shingle sets and emit a spanning forest. Groups too large for one
   task are split into blocks, which is enough to connect true duplicates.
4. Resolve the remaining components of split groups exactly: prune documents with too many exclusive
   shingles, and compare the rest against every document of the other components in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from formlake.llm.arrays import list_array, split_batches_by_text_size
from formlake.llm.frames import (
    broadcast_if_small,
    select_unique_documents,
    deduplicate_by_key,
)
from formlake.llm.sketches import (
    band_keys,
    fast_sketches,
    flatten,
    intersection_sizes,
    shingle_sets,
)
from formlake.llm.tiles import assign_tiles, local_connected_components
from formlake.operators.components import connected_components
from formlake.session import materialize

LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no band with a probability of about
    ``(1 - s ** band_size) ** bands``: one in eight million at 0.8. Lower thresholds need more or
    smaller bands. A block holds about ``block_documents`` or ``block_shingles``, whichever is
    reached first; these two control task size and do not affect recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 5
    block_documents: int = 400
    block_shingles: int = 400_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    def is_reached(self, intersection, union):
        """Check set sizes (arrays or columns) against the Jaccard threshold using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per ``doc_id``.

    Shingles are word n-grams of ``text``, ASCII-lowercased and compared by 64-bit hash. Texts are
    never truncated, and the threshold is inclusive. Null, empty or blank texts have no shingles
    and are never linked. Rows are deduplicated by id, keeping the greatest row, and rows with a
    null id are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    docs = select_unique_documents(docs)
    sketches = materialize(_compute_sketches(docs, config))
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = broadcast_if_small(
        materialize(_find_identical_shingle_sets(non_empty))
    )
    members = materialize(
        _candidate_groups(
            non_empty.join(exact_duplicates, "doc_id", "left_anti"), config
        )
    )
    roots = broadcast_if_small(_find_components(members, docs, config))
    return (
        sketches.join(exact_duplicates, "doc_id", "left")
        .withColumn("node", coalesce("original", "doc_id"))
        .join(roots, "node", "left")
        .select("doc_id", "n_shingles", coalesce("root", "node").alias("component_id"))
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicate_groups`` keeps."""
    docs = deduplicate_by_key(docs, "doc_id")
    duplicate_ids = materialize(
        near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs.doc_id == duplicate_ids.doc_id,
        "left_anti",
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            keys = band_keys(
                fast_sketches(sets, config.bands * config.band_size), config.bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "bands": list_array(keys.ravel(), np.full(len(sets), config.bands)),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
    )


def _min_doc_per_shared_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each ``key`` shared by multiple documents, with their minimum id as ``output_col``.

    The result is materialized because Spark splits a skewed key in a join with a table but not with an aggregate.
    """
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), count("*").alias("holders")
    )
    return broadcast_if_small(
        materialize(key_stats.filter("holders > 1").drop("holders"))
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the minimum document id with the same shingle set."""
    originals = _min_doc_per_shared_key(sketches, "fingerprint", "original")
    return (
        sketches.join(originals, "fingerprint")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each candidate ``group``, keyed by the minimum document id of its buckets."""
    entries = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    buckets = _min_doc_per_shared_key(entries, "bucket", "group")
    min_weight = config.block_shingles // config.block_documents
    return (
        entries.join(buckets, "bucket")
        .select("group", "doc_id", "n_shingles")
        .distinct()
        .withColumn("weight", greatest("n_shingles", lit(min_weight)))
    )


def _find_components(
    members: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the minimum id in its connected component."""
    candidates = broadcast_if_small(members.select("doc_id").distinct())
    texts = materialize(docs.join(candidates, "doc_id", "left_semi"))
    n_blocks = ceil(F.sum("weight") / config.block_shingles)
    large_groups = materialize(
        members.groupBy("group").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    members = members.join(broadcast_if_small(large_groups), "group", "left").fillna(
        {"blocks": 1}
    )
    roots = connected_components(_verify_links(_assign_blocks(members), texts, config))
    if large_groups.isEmpty():
        return roots
    unresolved = materialize(
        _find_unresolved_members(members.filter("blocks > 1"), roots, texts, config)
    )
    assignments = assign_tiles(unresolved, "doc_id", config.block_shingles)
    return connected_components(_verify_links(assignments, texts, config).union(roots))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, replicating its minimum-id document to every block."""
    block = expr(
        "explode(if(doc_id = group, sequence(0, blocks - 1), array(pmod(xxhash64(group, doc_id), blocks))))"
    )
    assignments = members.select("group", "doc_id", block.alias("block"))
    return assignments.selectExpr(
        "struct(group, block) AS tile", "doc_id", "doc_id AS clique"
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return members that could still link to another component in their group, with their own as ``clique``.

    A shingle exclusive to one member adds to every union and no intersection, which bounds its similarity.
    """
    exclusive_counts = _count_exclusive_shingles(
        texts.join(members, "doc_id", "left_semi"), config.shingle_words
    )
    members = materialize(
        members.join(exclusive_counts, "doc_id", "left")
        .join(roots, expr("doc_id = node"), "left")
        .withColumns({"own": zeroifnull("own"), "clique": coalesce("root", "doc_id")})
    )
    disconnected_groups = (
        members.groupBy("group")
        .agg(
            F.min("own").alias("least_own"),
            expr("min(clique) < max(clique) AS is_divided"),
        )
        .filter("is_divided")
    )
    return (
        members.join(disconnected_groups, "group")
        .filter(
            config.is_reached(expr("n_shingles - own"), expr("n_shingles + least_own"))
        )
        .select("group", "doc_id", "weight", "clique")
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each document's shingles that occur in no other document, omitting zero counts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            hashes, row_indices = flatten(shingle_sets(batch["text"], shingle_words))
            shingles, first_indices, doc_counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(row_indices[first_indices])
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "doc_id": doc_ids,
                    "holders": doc_counts,
                }
            )

    return (
        texts.mapInArrow(
            count_doc_frequencies, "shingle long, doc_id long, holders long"
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )


def _verify_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify cross-clique pairs in each tile and return a spanning forest as ``high`` to ``low`` edges."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_text_size(batches):
            columns = (batch[name].to_pylist() for name in ("tile", "doc_id", "clique"))
            yield from zip(*columns, shingle_sets(batch["text"], config.shingle_words))

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, ids, cliques, sets = zip(*rows)
            sizes = np.array([len(shingles) for shingles in sets])
            intersections = intersection_sizes(sets)
            is_similar = config.is_reached(
                intersections, np.add.outer(sizes, sizes) - intersections
            )
            roots = local_connected_components(
                len(ids), *np.nonzero(is_similar & np.less.outer(cliques, cliques))
            )
            yield from (
                (ids[node], ids[root])
                for node, root in enumerate(roots.tolist())
                if node != root
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), LINKS_PER_BATCH):
            high, low = zip(*edges)
            yield pa.record_batch({"high": high, "low": low})

    return (
        assignments.join(texts, "doc_id")
        .select(col("tile").cast("string"), "doc_id", "clique", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(verify_partition, "high long, low long")
    )
