"""DataFrame transformations and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    max_by,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from formlake.session import configure, materialize

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row for each remaining key.

    Rows are compared as strings. Only the key column and the rows with duplicate keys are shuffled.
    """
    configure(df.sparkSession)
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if not (n_duplicate_keys := duplicate_keys.count()):
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    keyed_rows = df.select(key, struct("*").alias("row"))
    duplicate_groups = keyed_rows.join(duplicate_keys, key, "left_semi").groupBy(key)
    max_rows = materialize(
        duplicate_groups.agg(max_by("row", col("row").cast("string")).alias("row"))
    )
    deduplicated = (
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .union(max_rows)
        .select("row.*")
    )
    # Callers scan the result several times, which is only cheap if the anti join is a broadcast join.
    return (
        deduplicated
        if n_duplicate_keys <= MAX_BROADCAST_ROWS
        else materialize(deduplicated)
    )


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text_or_empty()), "doc_id"
    )


def deterministic_uniform(key: Column | str, seed: int = 0) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: Column | str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting by key hash, independent of partitioning."""
    sample_value = deterministic_uniform(key)
    # Without this filter, every task would return its own top ``limit`` rows.
    candidates = df.filter(sample_value < (1.2 * limit + 50) / max(df.count(), 1))
    return candidates.orderBy(sample_value).limit(limit)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping its name."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for rows with non-null text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
