"""Tests for the built-in text queries and the corpus pipeline on sample and generated data."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from tests.builders import arrow_table
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.settings import sample_dir
from tickloom.llm import queries
from tickloom.sources.scratch import materialize_to_table
from tickloom.statements import statement

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
JOBS = [
    queries.source_mix,
    queries.quality_scores,
    queries.shard_assignment,
    queries.url_verdicts,
    queries.exact_duplicate_groups,
    queries.packed_sequences,
    queries.page_texts,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.near_duplicate_classes,
    corpus_pipeline.run,
]


def write_input_tables(data_dir, **tables):
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["url_verdicts", "exact_duplicate_groups", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, name):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir()}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(statement(name)))
    assert_same_rows(getattr(queries, name)(spark, sample_dir()), expected)


def test_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    data_dir = write_input_tables(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda job: len(job(spark.newSession(), data_dir).collect()), JOBS[::-1]
        )
    assert list(counts) == [0] * len(JOBS)


@pytest.mark.parametrize("query", [queries.source_mix, queries.exact_duplicate_groups])
def test_mixing_and_exact_dedup_use_no_python_udfs(spark, monkeypatch, query):
    monkeypatch.setattr(UserDefinedFunction, "__init__", None)
    assert (
        query(spark, sample_dir()).count()
        == queries.read_table(spark, sample_dir()).count()
    )


def test_extraction_runs_in_one_pass_without_shuffle(spark, capsys):
    queries.page_texts(spark, sample_dir()).explain()
    assert re.findall("Exchange|ArrowEvalPython", capsys.readouterr().out) == [
        "ArrowEvalPython"
    ]


def test_classifier_has_high_recall_on_held_out_documents(spark):
    labels_df = queries.read_table(spark, sample_dir("sf0.01"), "labels")
    held_out_df = queries.quality_scores(spark, sample_dir("sf0.01")).filter("held_out")
    confusion_matrix = Counter(
        values(held_out_df.join(labels_df, "doc_id"), "quality", "predicted")
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
    assert confusion_matrix[0, 0] and confusion_matrix[1, 1]


def test_held_out_labels_do_not_leak_into_scores(spark, rng, tmp_path):
    rows = [(n, random_text(rng, 20 + 60 * (n % 2))) for n in range(100)]
    baseline_dir = write_input_tables(
        tmp_path / "a", documents=rows, labels=[(n, n % 2) for n in range(100)]
    )
    scores_df = queries.quality_scores(spark, baseline_dir)
    flipped_labels = [
        (n, (n + held_out) % 2)
        for n, held_out in values(scores_df, "doc_id", "held_out")
    ]
    flipped_dir = write_input_tables(
        tmp_path / "b", documents=rows, labels=flipped_labels
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scores_df, tolerance=0)


def test_each_pipeline_stage_outputs_expected_documents(spark, rng):
    clean = [(n, random_text(rng, 100), ["a", "b", None][n % 3]) for n in range(60)]
    low_quality = [
        (100, None, "a"),
        (101, "", "b"),
        (102, "la " * 99, "a"),
        (None, "short", None),
    ]
    duplicates = [
        (200, clean[0][1].upper(), "a"),
        (201, apply_random_edits(rng, clean[1][1], 1), "b"),
        clean[2],
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates)
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_to_table(stage(spark, docs_df, "unused"), name)
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage["quality_rules"] == sorted([*range(60), 2, 200, 201])
    assert ids_by_stage["exact_dedup"] == [*range(1, 60), 200, 201]
    assert ids_by_stage["near_dedup"] == [*range(1, 60), 200]
    # The word budget equals 90 documents: "a" is capped at 40 of its target of 45, and the others split 50.
    assert Counter(n % 200 % 3 for n in ids_by_stage["mixing"]) == {0: 40, 1: 17, 2: 33}
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
