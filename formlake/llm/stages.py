"""Pipeline stages that apply the operators to documents with their production settings.

Each stage takes a SparkSession, the input documents, and the folder containing the other corpus tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from formlake.llm.decontamination import drop_contaminated
from formlake.llm.mixing import MarginalTarget, mix_documents, with_topic_and_tokens
from formlake.llm.near_duplicates import drop_near_duplicates
from formlake.llm.quality import RuleEnsemble, drop_low_quality, fit_rule_ensemble
from formlake.llm.secret_scan import redact_secrets
from formlake.session import configure
from formlake.sources.datasets import get_table_path

# The mix samples half the tokens, rebalancing sources the most and topics the least.
MIX_MARGINS = (
    MarginalTarget("topic", exponent=0.95),
    MarginalTarget("lang", exponent=0.8),
    MarginalTarget("source", exponent=0.5),
)
MIX_SHARE = 0.5


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``folder`` without enforcing a schema."""
    return configure(spark).read.parquet(get_table_path(folder, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of the corpus held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Fit the quality model on the folder's ``documents`` and ``labels``, excluding the held-out set."""
    training_labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return fit_rule_ensemble(
        read_corpus_table(spark, folder, "documents"), training_labels
    )


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents classified as low quality. See ``score_quality`` for edge cases."""
    return drop_low_quality(docs, fit_quality_model(spark, folder))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. See ``near_duplicate_groups`` for edge cases."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. See ``find_benchmark_items`` for edge cases."""
    return drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact likely live credentials and keep the documents. See ``redact_secrets`` for edge cases."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the training mix, adding ``topic``, ``n_tokens`` and ``probability``. See ``rake`` for edge cases."""
    return mix_documents(with_topic_and_tokens(docs), MIX_MARGINS, MIX_SHARE)
