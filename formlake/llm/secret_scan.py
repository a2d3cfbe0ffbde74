"""Detect credentials and classify them as likely live or examples by their prevalence in the corpus.

A key copied from documentation appears in many repositories with unrelated owners. A leaked key is
confined to one owner, however often it is repeated. Candidates are shuffled and stored only as
SHA-256 digests, and the module uses only built-in Spark SQL functions.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from formlake.llm.frames import (
    MAX_BROADCAST_ROWS,
    deduplicate_by_key,
    refresh_char_counts,
    text_or_empty,
)
from formlake.session import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` captures the secret and must end the match. Secrets under ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# Vendor-prefixed tokens, passwords in URLs, bearer tokens, and private key bodies.
DETECTORS = (
    *BASE_DETECTORS,
    SecretPattern(
        "vendor", "(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    SecretPattern("url", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", group=1, min_length=6),
    SecretPattern("bearer", r"Bearer ([A-Za-z0-9+/_.=-]+)", group=1, min_length=20),
    SecretPattern(
        "key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]+)", group=1, min_length=64
    ),
)
# Obvious placeholders: common dummy words or a single repeated character.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|^(.)\1*+$"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the minimum counts for classifying a secret as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate secret in the full ``text``, with its offsets, prevalence and ``verdict``.

    The columns are ``doc_id``, ``kind``, ``start``, ``secret_start`` and ``end`` (code points, end
    exclusive), ``secret_sha256``, the corpus-wide counts of ``repositories`` and ``owners``, and
    ``verdict``: "example" if both ``ownership`` thresholds are met, otherwise "placeholder" or "live".
    Matches of the same kind don't overlap; those of different kinds may.

    Null and empty texts have no candidates. A null owner or repository counts as one distinct
    value. Rows are deduplicated by id, keeping the greatest row, and rows with a null id are
    dropped. Other columns are ignored. Empty input produces an empty result.
    """
    ownership_cols = col(ownership.owner).alias("owner"), col(
        ownership.repository
    ).alias("repository")
    docs = deduplicate_by_key(
        docs.select("doc_id", text_or_empty(), *ownership_cols), "doc_id"
    )
    candidates = materialize(_find_candidates(docs))
    # Spark can split a skewed join key against a materialized table, but not against an aggregate on that key.
    prevalence = materialize(
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    span_cols = "doc_id", "kind", "start", "secret_start", "end"
    return candidates.join(prevalence, "secret_sha256").select(
        *span_cols, *prevalence.columns, verdict.alias("verdict")
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Find candidate secrets. Spark doesn't return match offsets, so use a running sum of gap and match lengths."""

    def detector_if_matched(detector: SecretPattern) -> Column:
        fields = (lit(value).alias(name) for name, value in asdict(detector).items())
        return when(col("text").rlike(detector.pattern), struct(*fields))

    match_parts = arrays_zip(
        split("text", col("pattern")).alias("gap"),
        regexp_extract_all("text", col("pattern"), 0).alias("whole"),
        regexp_extract_all("text", col("pattern"), col("group")).alias("secret"),
    )
    matches = (
        docs.select("*", inline(array(*map(detector_if_matched, DETECTORS))))
        .filter("kind IS NOT NULL")
        .select(
            "doc_id",
            "owner",
            "repository",
            "kind",
            "min_length",
            posexplode(match_parts).alias("number", "piece"),
        )
        .filter("piece.whole IS NOT NULL")
        .withColumns(
            {
                "gap_length": length("piece.gap"),
                "whole_length": length("piece.whole"),
                "secret_length": length("piece.secret"),
                "secret_sha256": sha2("piece.secret", 256),
                "is_placeholder": col("piece.secret").rlike(PLACEHOLDER_PATTERN),
            }
        )
    )
    window = Window.partitionBy("doc_id", "kind").orderBy("number")
    return (
        matches.withColumn("end", F.sum(expr("gap_length + whole_length")).over(window))
        .filter("secret_length >= min_length")
        .withColumns(
            {
                "start": expr("`end` - whole_length"),
                "secret_start": expr("`end` - secret_length"),
            }
        )
        .drop(
            "piece",
            "number",
            "min_length",
            "gap_length",
            "whole_length",
            "secret_length",
        )
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    verdicts: tuple[str, ...] = ("live",),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret whose verdict is in ``verdicts`` with ``replacement``.

    Overlapping or adjacent secrets are merged into one replacement. All columns are preserved and
    ``n_chars`` is recomputed. Null text stays null; see ``scan_secrets`` for other edge cases.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    spans = materialize(
        _merge_spans(
            scan_secrets(docs, ownership).filter(col("verdict").isin(*verdicts))
        )
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("cuts")
    )
    if spans.count() <= MAX_BROADCAST_ROWS:
        spans_by_doc = broadcast(spans_by_doc)

    text, spans = col("row.text"), col("cuts")
    segment_starts = array_prepend(spans["end"], 0)
    segment_ends = array_append(spans["start"], length(text))
    segments = zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: substring(text, start + 1, end - start),
    )
    redacted = when(spans.isNull(), text).otherwise(array_join(segments, replacement))
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    return refresh_char_counts(
        joined.select(col("row").withField("text", redacted).alias("row")).select(
            "row.*"
        )
    )


def _merge_spans(findings: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id").orderBy("secret_start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.withColumn("is_apart", col("secret_start") > max_previous_end)
        .withColumn("span", count_if("is_apart").over(window))
        .groupBy("doc_id", "span")
        .agg(
            F.min("secret_start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
    )
