"""Time-ordered record keys (ULIDs) and HMAC tokens."""

import hmac
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    encode,
    expr,
    lit,
    sha2,
    substring,
    timestamp_millis,
    translate,
    unhex,
    when,
)

# Crockford's Base32 alphabet, used to encode ULIDs.
ULID_ALPHABET = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"

# Block size and pad bytes of HMAC-SHA256 (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_INNER_PAD = 0x36
_HMAC_OUTER_PAD = 0x5C


def ulid(entity: str, timestamp: str, *key_columns: str) -> Column:
    """Build a 26-character ULID: ``timestamp`` in milliseconds, then 80 bits hashed from ``key_columns``.

    Using a hash instead of random bits keeps keys deterministic across task retries and job
    reruns, so parent and child records always have matching keys.
    """
    hash_exprs = [
        f"xxhash64('{entity}', {salt}, {', '.join(key_columns)})" for salt in (1, 2)
    ]
    parts = [
        _base32(f"greatest(unix_millis({timestamp}), 0)", 10),
        *(_base32(h, 8) for h in hash_exprs),
    ]
    return expr(f"concat({', '.join(parts)})")


def _base32(number_sql: str, length: int) -> str:
    """Return comma-separated SQL expressions for the last ``length`` Base32 digits of a number."""
    shifts = range(5 * (length - 1), -1, -5)
    return ", ".join(
        f"substr('{ULID_ALPHABET}', int({number_sql} >> {n} & 31) + 1, 1)"
        for n in shifts
    )


def ulid_time(key: str) -> Column:
    """Extract the timestamp from a ULID; null if the string is not a valid ULID."""
    millis = conv(
        translate(
            substring(key, 1, 10), ULID_ALPHABET, (digits + ascii_uppercase)[:32]
        ),
        32,
        10,
    )
    is_ulid = col(key).rlike(rf"\A[0-7][{ULID_ALPHABET}]{{25}}\z")
    return when(is_ulid, timestamp_millis(millis.cast("bigint")))


def hmac_token(value: Column | str, secret: str, purpose: str) -> Column:
    """Compute the hex-encoded HMAC-SHA256 of a string, with a key derived from ``secret`` and ``purpose``."""
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256").ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )

    def keyed_hash(pad: int, message: Column) -> Column:
        return sha2(concat(lit(bytes(byte ^ pad for byte in key)), message), 256)

    inner_hash = keyed_hash(_HMAC_INNER_PAD, encode(value, "UTF-8"))
    return keyed_hash(_HMAC_OUTER_PAD, unhex(inner_hash))
