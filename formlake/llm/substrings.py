"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the minimum hash of its shorter word n-grams. Identical windows have the same
minimiser and so land in the same bucket. Adjacent windows usually share a minimiser, so each such *run*
of windows is shuffled as one string. This costs about three copies of the text instead of one per word
in a window. See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", 2015.

Hashes only group candidates: duplicates are confirmed by comparing the words. Two measures limit skew
from common phrases. Identical runs are deduplicated before the shuffle, and windows in buckets that a
sizing pass identifies as skewed are redistributed by their full-window hash.

Each batch compresses its runs into one block per bucket. A larger corpus has more buckets and
therefore smaller blocks; a shared dictionary limits the resulting loss in compression ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct

from formlake.llm.arrays import (
    run_start_mask,
    iter_equal_runs,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    rolling_hashes,
    split_batches_by_text_size,
    find_true_runs,
)
from formlake.llm.frames import select_unique_documents
from formlake.llm.words import TokenizedTexts
from formlake.session import materialize

PACK_BATCH_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_TEXT_BYTES = 16 << 10
PACKED_RUNS_SCHEMA = "bucket long, doc_id array<long>, start array<int>, n_words array<int>, packed binary"
SPAN_COLUMNS = ["doc_id", "start", "n_words"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 4,
    bucket_bytes: int = 8 << 20,
    dictionary_texts: int = 1000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, ``end``
    exclusive) and the remaining ``text``, which keeps the whitespace around each removed range. Words
    are split on ASCII whitespace and compared exactly. Windows are matched against the original input,
    and repeats within a single document are not removed. ``minimiser`` (in words), ``bucket_bytes`` and
    ``dictionary_texts`` (the number of short texts used to train the compression dictionary) only
    affect the shuffle; a task needs about fifteen times ``bucket_bytes`` of memory.

    Texts are never truncated. Null text is treated as empty, and text shorter than a window is unchanged.
    Rows with the same id are deduplicated by keeping the greatest, and rows with a null id are
    dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if min(window, minimiser, bucket_bytes) < 1:
        raise ValueError(
            "The window, the minimiser and the bucket size must be positive."
        )
    docs = select_unique_documents(docs)
    partitioner = _plan_buckets(docs, window, min(minimiser, window), bucket_bytes)
    dictionary = _build_compression_dictionary(docs, dictionary_texts)

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, PACK_BATCH_BYTES):
            yield from _pack_runs_by_bucket(batch, partitioner, dictionary)

    def find_duplicates(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_repeated_spans(packed_batches, window, dictionary)

    spans = docs.mapInArrow(pack_runs, PACKED_RUNS_SCHEMA).groupBy("bucket")
    spans = materialize(
        spans.applyInArrow(find_duplicates, "doc_id long, start int, n_words int")
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "n_words")).alias("spans")
    )
    return docs.join(spans_by_doc, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, split_batches_by_text_size(batches)),
        "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string",
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    window: int
    minimiser: int
    buckets: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def runs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, word count and bucket of each run of windows sharing a partition key."""
        hashes = words.hashes()
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        window_starts = concat_ranges(words.first, window_counts)
        keys = _sliding_min(
            rolling_hashes(hashes, self.minimiser), self.window - self.minimiser + 1
        )[window_starts]
        if len(self.crowded):
            is_skewed = np.isin(self.bucket_of(keys), self.crowded)
            keys[is_skewed] = rolling_hashes(hashes, self.window)[
                window_starts[is_skewed]
            ]
        is_run_start = run_start_mask(keys)
        is_run_start[lengths_to_offsets(window_counts[window_counts > 0])[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)) + self.window - 1,
            self.bucket_of(keys[run_starts]),
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Map partition keys to buckets, rehashing because minimisers are biased towards small values."""
        return (mix64(keys) % self.buckets).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _plan_buckets(
    docs: DataFrame, window: int, minimiser: int, bucket_bytes: int
) -> _WindowPartitioner:
    """Derive the bucket count from the corpus size, and flag buckets over twice the target size as skewed."""
    windows_per_run = (window - minimiser + 2) / 2
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    packed_bytes = text_bytes * (windows_per_run + window - 1) / windows_per_run
    partitioner = _WindowPartitioner(
        window, minimiser, ceil(packed_bytes / bucket_bytes)
    )

    def compute_bucket_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, PACK_BATCH_BYTES):
            words = TokenizedTexts(batch["text"])
            starts, n_words, buckets = partitioner.runs(words)
            run_sizes = pa.table(
                {
                    "bucket": buckets,
                    "bytes": words.ends[starts + n_words - 1] - words.starts[starts],
                }
            )
            totals = run_sizes.group_by("bucket", use_threads=False).aggregate(
                [("bytes", "sum")]
            )
            yield from totals.select(["bucket", "bytes_sum"]).to_batches()

    sizes_by_bucket = docs.mapInArrow(
        compute_bucket_sizes, "bucket long, bytes_sum long"
    ).groupBy("bucket")
    skewed_buckets = sizes_by_bucket.agg(F.sum("bytes_sum").alias("bytes")).filter(
        col("bytes") > 2 * bucket_bytes
    )
    return replace(
        partitioner,
        crowded=skewed_buckets.select("bucket").toArrow()["bucket"].to_numpy(),
    )


def _build_compression_dictionary(docs: DataFrame, sample_size: int) -> bytes:
    """Train a compression dictionary on the first short texts found, avoiding a full scan of the corpus."""
    sample = (
        docs.filter(octet_length("text").between(1, DICTIONARY_TEXT_BYTES))
        .select("text")
        .take(sample_size)
    )
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, [row.text.encode() for row in sample], level=1
        )
    except zstandard.ZstdError:
        # Training fails if the sample is too small. Fall back to compressing without a dictionary.
        return b""
    return dictionary.as_bytes()


def _pack_runs_by_bucket(
    batch: pa.RecordBatch, partitioner: _WindowPartitioner, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Emit one row of compressed runs per bucket, plus one row with only the spans of known duplicates."""
    words = TokenizedTexts(batch["text"])
    starts, n_words, buckets = partitioner.runs(words)
    order = np.argsort(buckets, kind="stable")
    doc_idx = np.repeat(np.arange(len(batch)), words.counts)[starts[order]]
    starts, n_words, buckets = starts[order], n_words[order], buckets[order]
    text, offsets = words.single_spaced()
    run_texts = [
        text[a:b]
        for a, b in zip(
            offsets[starts].tolist(), (offsets[starts + n_words] - 1).tolist()
        )
    ]
    runs = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": (starts - words.first[doc_idx]).astype(np.int32),
            "n_words": n_words.astype(np.int32),
        }
    )
    is_duplicate = _has_earlier_copy(
        _factorize(pa.array(run_texts, pa.binary())), runs["doc_id"].to_numpy()
    )
    run_texts, buckets = (
        np.array(run_texts, object)[~is_duplicate],
        buckets[~is_duplicate],
    )
    bucket_slices = list(iter_equal_runs(buckets))
    compressor = zstandard.ZstdCompressor(
        1, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    packed = [
        compressor.compress(b"\n".join(run_texts[rows])) for rows in bucket_slices
    ]
    run_counts = [rows.stop - rows.start for rows in bucket_slices]
    yield _build_packed_batch(
        runs.filter(~is_duplicate), buckets[run_start_mask(buckets)], run_counts, packed
    )
    arbitrary_bucket = partitioner.bucket_of(
        batch["doc_id"][:1].to_numpy().view(np.uint64)
    )
    yield _build_packed_batch(
        runs.filter(is_duplicate), arbitrary_bucket, [is_duplicate.sum()], [None]
    )


def _build_packed_batch(
    runs: pa.RecordBatch, buckets: np.ndarray, run_counts: list, packed: list
) -> pa.RecordBatch:
    list_columns = {
        name: list_array(runs[name], np.array(run_counts, np.int64))
        for name in SPAN_COLUMNS
    }
    return pa.record_batch(
        {"bucket": buckets, **list_columns, "packed": pa.array(packed, pa.binary())}
    )


def _flatten_spans(packed_batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {name: packed_batch[name].flatten() for name in SPAN_COLUMNS}
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _has_earlier_copy(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose code also occurs with a smaller document id."""
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicate spans, deduplicating incrementally so only distinct runs stay in memory."""
    buffered = []
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for packed_batch in batches:
        yield _flatten_spans(packed_batch.filter(packed_batch["packed"].is_null()))
        packed_batch = packed_batch.filter(packed_batch["packed"].is_valid())
        unpacked = pa.array(
            map(decompressor.decompress, packed_batch["packed"].to_pylist()),
            pa.binary(),
        )
        new_runs = _flatten_spans(packed_batch).append_column(
            "words", pc.split_pattern(unpacked, b"\n").flatten()
        )
        runs = pa.concat_batches([*buffered, new_runs])
        is_duplicate = _has_earlier_copy(
            _factorize(runs["words"]), runs["doc_id"].to_numpy()
        )
        yield runs.select(SPAN_COLUMNS).filter(is_duplicate)
        buffered = [runs.filter(~is_duplicate)]
    yield _find_repeated_windows(pa.concat_batches(buffered), window)


def _find_repeated_windows(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Expand runs into windows, sort them, and return those that also occur in a document with a smaller id."""
    word_codes = _factorize(pc.split_pattern(runs["words"], b" ").flatten())
    n_words = runs["n_words"].to_numpy()
    run_starts = lengths_to_offsets(n_words)[:-1]
    window_counts = n_words - window + 1
    window_starts = concat_ranges(run_starts, window_counts)
    run_idx = np.repeat(np.arange(len(runs)), window_counts)

    # A window with a unique hash can't be a duplicate. Only the remaining candidates are sorted word by word.
    hashes = rolling_hashes(word_codes.astype(np.uint64), window)[window_starts]
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    candidates = order[~(is_first & np.roll(is_first, -1))]
    window_starts = window_starts[candidates]
    run_idx = run_idx[candidates]
    window_keys = (
        word_codes[window_starts[:, None] + np.arange(window)]
        .view(f"V{word_codes.itemsize * window}")
        .ravel()
    )
    doc_ids = runs["doc_id"].to_numpy()[run_idx]
    is_duplicate = _has_earlier_copy(
        np.unique(window_keys, return_inverse=True)[1], doc_ids
    )

    starts = (
        runs["start"].to_numpy()[run_idx] + window_starts - run_starts[run_idx]
    ).astype(np.int32)
    spans = {
        "doc_id": doc_ids,
        "start": starts,
        "n_words": np.full(len(window_starts), window, np.int32),
    }
    return pa.record_batch(spans).filter(is_duplicate)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    words = TokenizedTexts(batch["text"])
    spans = batch["spans"].flatten()
    # Index words across the batch with a gap after each text, so merged spans never cross document boundaries.
    doc_starts = words.first + np.arange(len(batch))
    n_positions = len(words.starts) + len(batch)
    span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(doc_starts, span_counts) + spans.field("start").to_numpy()
    ends = starts + spans.field("n_words").to_numpy()
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_positions)
        - np.bincount(ends, minlength=n_positions)
    )
    starts, ends = find_true_runs(coverage > 0)
    doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1

    byte_starts = words.starts[starts - doc_idx]
    byte_lengths = words.ends[ends - doc_idx - 1] - byte_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = keep_mask[
        words.offsets[1:] - 1
    ] = False

    def sum_by_document(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(batch)).astype(np.int64)

    offsets = lengths_to_offsets(
        np.diff(words.offsets) - 1 - sum_by_document(byte_lengths)
    ).astype(np.int32)
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": sum_by_document(ends - starts),
            "removed": list_array(removed, sum_by_document()),
            "text": pa.StringArray.from_buffers(
                len(batch), pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
            ),
        }
    )
