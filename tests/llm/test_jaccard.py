"""Tests for the similarity join against an all-pairs reference, and for Bayesian pruning."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from mirrorhouse.llm.jaccard import drop_near_duplicates, similar_documents
from mirrorhouse.llm.loners import find_isolated_texts
from mirrorhouse.llm.minhash import MinHashSearch
from mirrorhouse.llm.queries import near_copies
from mirrorhouse.llm.words import Words
from mirrorhouse.operators import graph
from mirrorhouse.session import temporary_settings
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    apply_random_edits,
    generate_text,
    expected_similarity_clusters,
)
from tests.support.compare import assert_rows_equal


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("options", [{}, {"block_texts": 7, "block_words": 1500}])
def test_matches_all_pairs_reference(spark, options):
    near_duplicates = [
        (n, apply_random_edits(generate_text(77, 120), n, n % 3))
        for n in range(100, 180)
    ]
    chain = [(200 + n, make_numbered_words(10 * n, 10 * n + 104)) for n in range(12)]
    # One pair is exactly at the threshold (40 of 50 shingles) and another is just below it.
    borderline = [(300 + n, make_numbered_words(1000, 1000 + n)) for n in (44, 54, 67)]
    rows = make_edge_case_rows() + near_duplicates + chain + borderline
    result_df = similar_documents(
        make_documents_df(spark, rows, clashing=True), **options
    )
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "n_links", "kept"),
        expected_similarity_clusters(rows),
    )


def test_large_star_merges_components_across_partitions(spark):
    chain = [(n, make_numbered_words(10 * n, 10 * n + 104)) for n in range(12)]
    # AQE would otherwise coalesce these small partitions.
    no_coalescing = temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with no_coalescing, patch.object(
        graph, "_large_star", wraps=graph._large_star
    ) as large_star:
        result_df = similar_documents(make_documents_df(spark, chain))
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "n_links", "kept"),
        expected_similarity_clusters(chain),
    )
    assert large_star.called


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus_rows):
    assert_rows_equal(
        near_copies(spark, corpus_dir), expected_similarity_clusters(corpus_rows)
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, apply_random_edits(text, 0, 1)),
        (None, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    assert_rows_equal(
        deduplicated_df, make_documents_df(spark, rows[2:], clashing=True).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_texts_sharing_only_a_passage_are_excluded_from_comparison(spark):
    passage = make_numbered_words(0, 84)
    # The passage has 80 shingles, so 20 unique shingles put a text exactly at the threshold.
    unique_word_counts = [0, 20, 21, *range(30, 130)]
    texts = [
        f"{passage} {make_numbered_words(1000 * n, 1000 * n + n)}"
        for n in unique_word_counts
    ]
    docs_df = make_documents_df(spark, enumerate([*texts, texts[-1] + " again"]))
    isolated_df = find_isolated_texts(
        docs_df.selectExpr("doc_id AS node", "text"), 20_000, MinHashSearch()
    )
    assert sorted(row.node for row in isolated_df.collect()) == list(
        range(2, len(texts) - 1)
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    expected = density[grid >= 0.8].sum() / density.sum()
    assert MinHashSearch().chance_of_similarity(22, 32) == pytest.approx(expected)


@pytest.mark.parametrize("shared, survivors", [(80, 500), (30, 0)])
def test_pruning_keeps_similar_pairs_and_drops_others(shared, survivors):
    search = MinHashSearch(shingle_words=1)
    num_unique = (100 - shared) // 2
    texts = [
        make_numbered_words(
            1000 * pair + offset, 1000 * pair + offset + num_unique + shared
        )
        for pair in range(500)
        for offset in (0, num_unique)
    ]
    signatures = search.signatures(Words(pa.array(texts)))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert match_rates.var() == pytest.approx(
        shared * (100 - shared) / 1e4 / search.size, rel=0.25
    )
    assert search.prune(signatures, np.arange(1000).reshape(-1, 2).T).shape == (
        2,
        survivors,
    )


def test_prunes_pair_at_first_step_below_probability_threshold():
    search = MinHashSearch()
    signatures = np.zeros((2, search.size), np.uint16)
    signatures[1, : search.step] = 1
    assert search.prune(signatures, np.array([[0], [1]])).size == 0
    assert search.prune(signatures[:, ::-1], np.array([[0], [1]])).size == 2
