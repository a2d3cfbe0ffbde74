"""Queries that run each operator on a full corpus table and return a report that is easy to compare."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from formlake.llm import chat, pii, stages, warc
from formlake.llm.decontamination import find_benchmark_items
from formlake.llm.embeddings import embedding_duplicate_groups
from formlake.llm.frames import broadcast_if_small
from formlake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from formlake.llm.pii_candidates import STRICT_FORMATS
from formlake.llm.pii_examples import generate_synthetic_annotations
from formlake.llm.quality import score_quality
from formlake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from formlake.llm.stages import read_corpus_table
from formlake.llm.substrings import remove_repeated_passages
from formlake.operators.joins import union_all
from formlake.operators.ordering import find_hot_keys
from formlake.session import materialize, get_checkpoint_dir


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and flag those in the held-out set."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, stages.fit_quality_model(spark, folder)).select(
        "doc_id",
        stages.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base detector matches, plus its actionable secrets as kind "live"."""
    docs = read_corpus_table(spark, folder, "documents")
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def build_span(kind: Column, start_col: str) -> Column:
        rank = array_position(lit([*kinds, "live"]), kind)
        return struct(
            col(start_col).alias("start"), rank.alias("rank"), "end", kind.alias("kind")
        )

    findings = (
        scan_secrets(docs)
        .groupBy("doc_id")
        .agg(
            collect_list(
                when(col("kind").isin(kinds), build_span(col("kind"), "start"))
            ).alias("base"),
            collect_set(
                when(col("verdict") == "live", build_span(lit("live"), "secret_start"))
            ).alias("live"),
            collect_set(when(col("verdict") == "example", col("secret_start"))).alias(
                "examples"
            ),
        )
    )
    base_spans, live_spans, example_starts = (
        coalesce(name, array()) for name in ("base", "live", "examples")
    )
    return (
        _document_ids(docs)
        .join(findings, "doc_id", "left")
        .select(
            "doc_id",
            *_span_report(
                sort_array(base_spans),
                sort_array(concat(base_spans, live_spans)),
                kinds,
            ),
            size(live_spans).cast("long").alias("n_live"),
            size(example_starts).cast("long").alias("n_example"),
        )
    )


def archived_pages(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, by default in the checkpoint directory, and report each page's record."""
    archive = archive or f"{get_checkpoint_dir(spark)}/archive-{uuid4().hex}"
    warc.write_warc(read_corpus_table(spark, folder, "pages"), archive)
    records = materialize(warc.read_warc(spark, archive, payloads=False))
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    responses = responses.withColumn("refers_to", lit(None).cast("long")).select(
        *columns
    )
    return responses.union(revisits.join(payloads, "record_id").select(*columns))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's strict PII matches and the additional spans detected by the model."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    annotated_docs = pii.find_personal_data(
        docs, pii.fit_detector(generate_synthetic_annotations(docs))
    )
    strict_spans = F.filter("findings", lambda finding: finding["is_strict"])
    return annotated_docs.select(
        "doc_id",
        *_span_report(strict_spans, col("findings"), list(STRICT_FORMATS)),
        size("findings").cast("long").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the number of words duplicated from earlier documents and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents sampled for the training mix."""
    return stages.mix(spark, read_corpus_table(spark, folder, "documents"), folder)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and maximum containment."""
    docs = read_corpus_table(spark, folder, "documents")
    contamination = (
        find_benchmark_items(docs, read_corpus_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        _document_ids(docs)
        .join(contamination, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "zeroifnull(containment) AS containment",
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, based on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's links and near-duplicate group among vectors with the same label."""
    return embedding_duplicate_groups(read_corpus_table(spark, folder, "embeddings"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and loss-masked text.

    A digest needs the whole conversation. Short ones are partitioned by ``conv_id`` up front, which saves a
    shuffle. Long ones are formatted and parsed across many tasks, and only the digest runs in a single task.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    hot_keys = materialize(find_hot_keys(turns, ["conv_id"], chat.SEGMENT_TURNS))
    long_ids = broadcast_if_small(hot_keys.selectExpr("conv_id AS long_id"))
    on = expr("conv_id <=> long_id")
    subsets = turns.join(long_ids, on, "left_anti").repartition("conv_id"), turns.join(
        long_ids, on, "left_semi"
    )
    return union_all(
        _segment_digests(chat.format_conversations(subset)) for subset in subsets
    )


def _segment_digests(segments: DataFrame) -> DataFrame:
    parsed = segments.withColumn("turns", chat.parse_turns(col("formatted")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    segment = struct(
        isnull("segment").alias("is_last"),
        "segment",
        array_join(lines, "").alias("transcript"),
        chat.masked_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(segment)).alias("segments"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    loss_text = array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.transcript", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _document_ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()


def _span_report(
    base_spans: Column, all_spans: Column, kinds: list[str]
) -> list[Column]:
    """Return columns for base span counts by kind, the base span digest, and all spans as ``kind:start:end,...``."""

    def serialize(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count, kinds),
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(all_spans).alias("spans"),
    ]
