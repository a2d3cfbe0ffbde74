"""Read and write pages as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, so it can be fetched by offset. Individual records are too
short to compress well, so a dictionary is trained on the crawl's records and stored in a skippable
frame at the start of every file. Tasks access the folder through ``pyarrow.fs``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from formlake.llm.frames import bounded_sample, text_or_empty
from formlake.llm.warc_format import (
    END_OF_BLOCK,
    encode_dictionary_frame,
    encode_record,
    encode_http_headers,
    payload_digest,
    read_records,
    train_dictionary,
)
from formlake.session import configure, materialize
from formlake.sources.folders import Folder

SUFFIX = ".warc.zst"
# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
INDEX_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "record_type": "string",
        "file": "string",
        "offset": "int64",
        "length": "int64",
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "refers_to": "string",
        "payload_digest": "string",
        "payload_bytes": "int64",
        "payload": "binary",
    }
)


@dataclass(frozen=True)
class CompressionConfig:
    """Archive compression settings and the size at which to roll over to a new file.

    The dictionary is trained on at most ``sample_records`` records, excluding those with payloads
    over ``sample_record_bytes``. The product of the two bounds the data collected to the driver.
    """

    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_records: int = 1000
    sample_record_bytes: int = 128 << 10
    file_bytes: int = 1 << 30


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a folder with no existing archives, and return the index.

    The index has each record's ``page_id``, ``record_type``, ``file``, ``offset`` and ``length``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL)
    is written as a response, and the others as revisits that refer to it. ``captured_at`` defaults to now.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A null or empty URL
    is written as ``about:blank``; spaces, control and non-ASCII characters in URLs are percent-encoded.
    Null ids sort first. Duplicate rows are written once, other columns are ignored, and empty
    input produces an empty folder.

    Files are renamed into place only when complete, and a retried task writes the same bytes under
    the same name, so executor failures neither lose nor duplicate records.
    """
    target = Folder(configure(pages.sparkSession), folder).absolute()
    if any(name.endswith(SUFFIX) for name in target.names()):
        raise FileExistsError(f"{folder} holds archives already.")
    target.create()
    location = target.path
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _build_compression_dictionary(pages, date, compression)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batch_rows(
            _write_files(rows, location, date, dictionary, compression), INDEX_SCHEMA
        )

    records = _with_hashes(pages)
    return materialize(
        records.repartition("record")
        .join(materialize(_find_revisits(records, min_revisit_bytes)), "record", "left")
        .sortWithinPartitions("record")
        .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )


def _with_hashes(pages: DataFrame) -> DataFrame:
    """Add SHA-256 ``content`` and ``record`` hashes. SHA-1 is too weak to establish payload equality."""
    hashed = pages.withColumn("content", sha2("payload", 256))
    return hashed.withColumn(
        "record", sha2(to_json(struct("page_id", "url", "content")), 256)
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``record`` with a duplicate payload to the ``original`` record that stores it.

    The originals are materialized before the join so Spark can split partitions skewed by a common payload.
    """
    metadata = materialize(
        records.where(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = materialize(
        metadata.groupBy("content")
        .agg(
            F.max(struct("page_id", "url", "record")).alias("original"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    return (
        metadata.join(originals, "content")
        .where("record != original.record")
        .select("record", "original")
        .distinct()
    )


def _build_compression_dictionary(
    pages: DataFrame, date: str, compression: CompressionConfig
) -> bytes:
    small_pages = pages.where(F.length("payload") <= compression.sample_record_bytes)
    sample = _with_hashes(
        bounded_sample(
            small_pages, struct("page_id", "url"), compression.sample_records
        )
    )
    records = [_encode_row(row, date) for row in sample.toArrow().to_pylist()]
    return train_dictionary(records, compression.dictionary_bytes, compression.level)


def _record_id(row: dict) -> str:
    return f"<{UUID(row['record'][:32], version=5).urn}>"


def _uri(row: dict) -> str:
    return quote(row["url"] or "about:blank", safe=punctuation)


def _record_type(row: dict) -> str:
    return "revisit" if row.get("original") else "response"


def _encode_row(row: dict, date: str) -> bytes:
    payload = row["payload"]
    fields = {
        "WARC-Type": _record_type(row),
        "WARC-Record-ID": _record_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not (original := row.get("original")):
        return encode_record(fields, encode_http_headers(len(payload)) + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": _uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, encode_http_headers(len(payload)))


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_files(
    rows: Iterator[dict],
    location: str,
    date: str,
    dictionary: bytes,
    compression: CompressionConfig,
) -> Iterator[dict]:
    """Write one partition's sorted rows, skipping duplicates, and yield their index entries."""
    file_system, folder = _resolve_file_system(location)
    compressor = zstandard.ZstdCompressor(
        compression.level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    row, file_numbers = next(rows, None), count()
    while row:
        name = f"pages-{TaskContext.get().partitionId():06d}-{next(file_numbers):04d}{SUFFIX}"
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(encode_dictionary_frame(dictionary))
            limit = offset + compression.file_bytes
            while row and offset <= limit:
                length = archive.write(compressor.compress(_encode_row(row, date)))
                yield dict(
                    zip(
                        INDEX_SCHEMA.names,
                        (row["page_id"], _record_type(row), name, offset, length),
                    )
                )
                offset, last_hash = offset + length, row["record"]
                row = next(
                    (
                        candidate
                        for candidate in rows
                        if candidate["record"] != last_hash
                    ),
                    None,
                )
        file_system.move(temp_path, f"{folder}/{name}")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the folder's ``.warc.zst`` files as one row per record. Each file is streamed by a single task.

    The output follows ``RECORD_SCHEMA``. Only responses have ``payload_bytes`` and, if ``payloads``
    is true, a ``payload``. A revisit references its response's ``record_id`` in ``refers_to``.
    A payload digest mismatch or a corrupt record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_system, path = _resolve_file_system(location)
            with file_system.open_input_file(path) as archive:
                yield from _batch_rows(
                    (
                        _decode_record(*record, payloads)
                        for record in read_records(archive)
                    ),
                    RECORD_SCHEMA,
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _decode_record(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
    }
    if row["record_type"] != "response":
        return row
    payload = block.partition(END_OF_BLOCK)[2]
    if algorithm == "sha1" and digest != payload_digest(payload):
        raise ValueError(f"The payload of {row['record_id']} doesn't match its digest.")
    return row | {
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }


def _batch_rows(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, estimating each row as its payload size plus 1 KiB."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 1024 + len(row.get("payload") or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
