"""Find benchmark items inside documents using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so fixed-length sketches would
not collide. Containment can instead be estimated from an item's smallest hashes: the probability that
each occurs in the document equals the containment (Koslicki and Zabeti, "Improving MinHash via the
containment index", 2019).

Items are partitioned by size in powers of two, and each partition's upper bound determines the length
of its bottom-k sketches, as in Zhu et al., "LSH Ensemble", 2016. A sketch is longer than the number of
shingles that a match may be missing, so there are no false negatives. A document's sketch contains all
its hashes up to the maximum in any item sketch, so it grows with the document. Candidate pairs are then
verified against the actual shingles. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    size,
    xxhash64,
)

from formlake.llm.frames import (
    broadcast_if_small,
    select_unique_documents,
    deduplicate_by_key,
    tokenize_words,
    text_or_empty,
)
from formlake.session import materialize


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria and tuning parameters for containment search.

    A candidate shares at least ``min_shared`` hashes with an item's sketch. Shingles found in more than
    ``common_items`` items, such as question boilerplate, are added to a sketch last, to avoid pairing
    every document containing that phrase with all those items. Neither setting changes the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_shared: int = 2
    common_items: int = 16

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.min_shared) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    def allowed_misses(self, n_shingles: Column) -> Column:
        """Return how many of an item's ``n_shingles`` shingles may be missing from a matching document."""
        max_miss_rate = 1 - Fraction(self.threshold).limit_denominator(10_000)
        return floor(n_shingles * max_miss_rate.numerator / max_miss_rate.denominator)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` whose ``containment`` is at least the threshold.

    Containment is ``n_shared / n_shingles``: the fraction of the item's distinct word shingles that
    occur anywhere in the document. Case, punctuation and whitespace are ignored. An item with fewer
    words than a shingle is matched as a single phrase.

    Null and empty texts match nothing. Every distinct item is searched for, even if its id is null
    or duplicated. Documents are deduplicated by id, keeping the maximum, and those with a null id
    are dropped. Other columns are ignored, and the result is empty if either input is empty.
    """
    docs = select_unique_documents(docs)
    item_shingles = materialize(_item_shingles(items, config.shingle_words))
    widths = item_shingles.agg(collect_set("width")).first()[0] or [
        config.shingle_words
    ]
    candidate_pairs = materialize(
        _find_candidate_pairs(
            docs, materialize(_item_sketches(item_shingles, config)), widths
        )
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidate_pairs.select("doc_id")), "doc_id", "left_semi"
    )
    matched_shingles = (
        _document_shingles(candidate_docs, widths)
        .join(broadcast_if_small(item_shingles.select("hash")), "hash", "left_semi")
        .select("doc_id", "shingle")
        .distinct()
    )
    return (
        candidate_pairs.join(item_shingles, "item")
        .join(matched_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "item_id", "n_shingles")
        .agg(count("*").alias("n_shared"))
        .filter(
            expr("n_shingles - n_shared") <= config.allowed_misses(col("n_shingles"))
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "n_shared",
            "n_shingles",
            "n_shared / n_shingles AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the documents with no match in ``find_benchmark_items``, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    contaminated_ids = materialize(
        find_benchmark_items(docs, items, config).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs.doc_id == contaminated_ids.doc_id,
        "left_anti",
    )


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``width`` words, with the ``shingle`` and its ``hash``."""
    n_shingles = greatest(size("words") - width + 1, lit(0))
    ngrams = arrays_zip(
        *(F.slice("words", offset + 1, n_shingles) for offset in range(width))
    )
    words = [col("run")[str(offset)] for offset in range(width)]
    return (
        df.withColumn("run", explode(ngrams))
        .withColumns({"shingle": concat_ws(" ", *words), "hash": xxhash64(*words)})
        .drop("words", "run")
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    tokenized_df = docs.select("doc_id", tokenize_words(col("text")).alias("words"))
    return reduce(
        DataFrame.union, (_explode_shingles(tokenized_df, width) for width in widths)
    )


def _item_shingles(items: DataFrame, max_width: int) -> DataFrame:
    """Return the distinct shingles and shingle count per ``item``, a hash of the item's id and text."""
    tokenized_df = items.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        tokenize_words(text_or_empty()).alias("words"),
    ).withColumn("width", least(size("words"), lit(max_width)))
    by_width = (
        _explode_shingles(tokenized_df.filter(col("width") == width), width)
        for width in range(1, max_width + 1)
    )
    shingles = reduce(DataFrame.union, by_width).distinct()
    return shingles.withColumn(
        "n_shingles", count("*").over(Window.partitionBy("item"))
    )


def _item_sketches(shingles: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Build each item's bottom-k sketch, with the number of its hashes that a match must share."""
    common_flags = shingles.groupBy("hash").agg(
        (count("*") > config.common_items).alias("is_common")
    )
    n_shingles = col("n_shingles")
    size_upper_bound = F.pow(2, ceil(log2(n_shingles)))
    sketch_size = least(
        config.allowed_misses(size_upper_bound) + config.min_shared, n_shingles
    )
    return (
        shingles.join(common_flags, "hash")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("item").orderBy("is_common", "hash")),
        )
        .filter(col("rank") <= sketch_size)
        .select(
            "item",
            "hash",
            (sketch_size - config.allowed_misses(n_shingles)).alias("needed"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document-item pairs whose sketches share the required number of hashes."""
    max_hash = sketches.agg(F.max("hash")).first()[0]
    return (
        _document_shingles(docs, widths)
        .filter(col("hash") <= lit(max_hash))
        .join(broadcast_if_small(sketches), "hash")
        .groupBy("doc_id", "item", "needed")
        .agg(count_distinct("hash").alias("shared"))
        .filter("shared >= needed")
        .select("doc_id", "item")
    )
