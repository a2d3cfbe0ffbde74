"""Build a training mix from raw documents: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

The corpus folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage's
output is materialized to shared storage and read back by the next, so an executor failure recomputes
at most part of one stage. See ``formlake.llm.stages`` for how each stage handles edge cases.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from formlake.llm import stages
from formlake.session import build_session, materialize
from formlake.sources.folders import Folder, build_commit_options

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("secrets", stages.remove_secrets),
    ("mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = stages.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work`` and skip completed stages.

    Each stage attempt writes to its own directory, and only committed output is reused.
    """
    docs = stages.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_dir = Folder(spark, work) / stage_name
        checkpoint = next(
            filter(
                Folder.is_committed,
                (stage_dir / attempt for attempt in stage_dir.names()),
            ),
            None,
        )
        if not checkpoint:
            checkpoint = stage_dir / uuid4().hex
            stage(spark, docs, sf_dir).write.options(**build_commit_options()).parquet(
                checkpoint.path
            )
        docs = spark.read.parquet(checkpoint.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work", help="keep the stages of this corpus here, and resume from them"
    )
    arguments = parser.parse_args()
    session = build_session()
    mix = (
        resume(session, arguments.corpus, arguments.work)
        if arguments.work
        else run(session, arguments.corpus)
    )
    mix.write.parquet(arguments.output)
