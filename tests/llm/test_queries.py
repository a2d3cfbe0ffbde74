"""End-to-end tests for the queries and the pipeline on complete corpus directories."""

import duckdb
import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

import corpus_pipeline
from formlake.llm import queries, sql
from formlake.llm.stages import read_corpus_table
from formlake.session import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    create_documents_df,
    replace_random_words,
    get_physical_plan,
    generate_text,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def conversation_digests(spark, folder):
    return queries.conversation_digests(
        read_corpus_table(spark, folder, "conversations")
    )


BUILT_IN_ONLY_QUERIES = [
    queries.secret_spans,
    queries.mixed_documents,
    queries.benchmark_contamination,
    conversation_digests,
]
OTHER_QUERIES = [
    queries.quality_scores,
    queries.archived_pages,
    queries.personal_data_spans,
    queries.repeated_passages,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", BUILT_IN_ONLY_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert query in OTHER_QUERIES or not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "RDD")
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("name", sorted(sql.get_sql_statements()))
def test_query_matches_reference_sql(spark, samples, name):
    folder = samples / "sf0.01"
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    actual = getattr(queries, name)(spark, str(folder))
    expected = connection.sql(sql.get_sql_statements()[name])
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_predicts_quality_of_held_out_documents(spark, samples):
    folder = str(samples / "sf0.1")
    scores_df = queries.quality_scores(spark, folder).filter("held_out")
    labeled_rows = scores_df.join(
        read_corpus_table(spark, folder, "labels"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in labeled_rows
                    if row.quality == quality
                ]
            )
            >= 0.97
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    texts = {
        key: generate_text(key, 80).replace(" ", " $$$ " if key % 4 == 0 else " ")
        for key in range(200)
    }
    benchmark_text = generate_text("item", 20)
    texts |= {
        301: texts[1],
        302: replace_random_words(texts[2], 1, 0),
        303: f"{generate_text(303, 60)} {benchmark_text}",
    }
    texts |= {305: f"{generate_text(305, 80)} password=q1w2e3r4t5"}
    docs = create_documents_df(
        spark, [*texts.items(), (3, texts[3]), (None, generate_text("nameless", 80))]
    )
    folder = str(tmp_path)
    labels = [(key, int(key % 4 > 0)) for key in texts]
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, rows in (("labels", labels), ("benchmark", [(1, benchmark_text)])):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    filtered, deduplicated, decontaminated, redacted, mixed = (
        {row.doc_id: row.text for row in df.collect()} for df in results[1:]
    )
    assert filtered.keys() == {key for key in texts if key % 4} | {None}
    assert (
        deduplicated.keys()
        == collect_by_key(results[2]).keys()
        == filtered.keys() - {301, 302, None}
    )
    assert decontaminated == {key: texts[key] for key in deduplicated.keys() - {303}}
    assert redacted == decontaminated | {
        305: f"{generate_text(305, 80)} password=[SECRET]"
    }
    assert mixed.items() < redacted.items() and len(mixed) == pytest.approx(
        len(redacted) / 2, rel=0.25
    )
    assert all(df.dtypes == docs.dtypes for df in results[:-1])


def test_resume_reruns_only_failed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name, text_expr):
        return name, lambda spark, docs, folder: docs.withColumn(
            "text", expr(text_expr)
        )

    create_documents_df(spark, [(1, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    failing_expr = "string(raise_error(text))"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "text || 'b'"), make_stage("second", failing_expr)],
    )
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.resume(spark, str(tmp_path), f"{tmp_path}/work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", failing_expr), make_stage("second", "text || 'c'")],
    )
    assert collect_by_key(
        corpus_pipeline.resume(spark, str(tmp_path), f"{tmp_path}/work"), "text"
    ) == {1: ("abc",)}
