"""End-to-end tests for queries on the sample corpus and for the corpus pipeline."""

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mirrorhouse.llm import queries, sql
from mirrorhouse.llm.corpus import DOCUMENT_COLUMNS
from mirrorhouse.workspace import stage
from tests.llm.corpus import (
    expected_deduplicated_bytes,
    make_documents_df,
    apply_random_edits,
    generate_text,
    sha256,
)
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    result_df = query(spark, corpus_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_repeated_bytes_matches_reference(spark, corpus_dir, corpus_rows):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            num_spans,
            sha256(kept_bytes),
        )
        for (doc_id, text), (kept_bytes, num_spans) in expected_deduplicated_bytes(
            corpus_rows, 200
        ).items()
    ]
    assert_rows_equal(queries.repeated_bytes(spark, corpus_dir), expected)


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path, byte_pairs):
    base_text = generate_text(1, 200)
    unique_text = generate_text(2, 100)
    long_text = generate_text(3, 30_000)
    rows = [
        (1, base_text, "xx", "web"),
        (1, base_text, "xx", "web"),
        (2, None),
        (3, "buy now " * 50),
        (4, base_text.replace(" ", "\t")),
        (5, apply_random_edits(base_text, 0, 1)),
        (6, f"{generate_text(1, 60)} {unique_text}"),
        (7, generate_text(1, 30)),
        (None, long_text),
    ]
    docs_df, ids_by_stage = make_documents_df(spark, rows, clashing=True), []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6],
    ]
    expected = [
        (1, base_text, "xx", "web", None),
        (6, unique_text, None, None, len(unique_text)),
        (None, long_text, *[None] * 3),
    ]
    assert_rows_equal(docs_df, expected)

    tokenizer = Tokenizer.from_buffer(byte_pairs.content)
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length"))
    )
    assert_rows_equal(
        token_counts_df,
        [(row[0], len(tokenizer.encode(row[1]).ids) + 1) for row in expected],
    )


def test_pipeline_handles_empty_table(spark, tmp_path, byte_pairs):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
