"""Encode and decode WARC 1.1 records, compressed individually with a shared Zstandard dictionary."""

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from math import ceil
from typing import BinaryIO

import zstandard

# Magic number and header layout (magic, length) of the skippable frame at the start of a file.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER, FRAME_HEADER_BYTES = "<II", 8
END_OF_LINE, END_OF_BLOCK = "\r\n", b"\r\n\r\n"
MIN_TRAINING_RECORDS = 32
READ_BYTES = 1 << 18


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as is conventional in web archives."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return END_OF_LINE.join(lines).encode() + END_OF_BLOCK


def encode_http_headers(payload_bytes: int) -> bytes:
    """Encode the status line and headers of an HTTP 200 response with an HTML payload of the given size."""
    return _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting header fields whose value is None."""
    return b"".join(
        [
            _encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)}),
            block,
            END_OF_BLOCK,
        ]
    )


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating records if there are too few for the trainer."""
    records = records or [
        encode_record({"WARC-Type": "response"}, encode_http_headers(0))
    ]
    samples = records * ceil(MIN_TRAINING_RECORDS / len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, level=level
    ).as_bytes()


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress a file's dictionary and wrap it in a skippable frame."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    )


def read_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build the decompressor for an archive positioned at offset 0, leaving the stream at its first record."""
    magic, length = struct.unpack(
        FRAME_HEADER, archive.read(FRAME_HEADER_BYTES).ljust(FRAME_HEADER_BYTES)
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block. Raise on corrupt input."""
    frames = _iter_frames(archive)
    for frame in frames:
        header, _, block = frame.partition(END_OF_BLOCK)
        version, *lines = header.decode().split(END_OF_LINE)
        if not version.startswith("WARC/"):
            raise ValueError(f"A WARC record can't start with {version[:20]!r}.")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields["content-length"])
        # Other writers may split a long record across several frames.
        while len(block) < length + len(END_OF_BLOCK):
            if not (next_frame := next(frames, None)):
                raise ValueError(
                    f"WARC record {fields.get('warc-record-id')} is cut off."
                )
            block += next_frame
        yield fields, block[:length]


def _iter_frames(archive: BinaryIO) -> Iterator[bytes]:
    """Yield each non-empty frame, decompressed. Unlike a plain stream reader, this raises on a truncated frame."""
    decompressor = read_decompressor(archive)
    pending = b""
    while pending := pending or archive.read(READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(pending)]
        while not frame.eof:
            if not (compressed := archive.read(READ_BYTES)):
                raise ValueError("The archive is cut off within a frame.")
            chunks.append(frame.decompress(compressed))
        pending = frame.unused_data
        if content := b"".join(chunks):
            yield content
