"""Tests for exact deduplication and digest index consistency across batches and failures."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mirrorhouse.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from mirrorhouse.llm.store import bucketed_join_settings
from tests.llm.corpus import make_edge_case_rows, make_documents_df, id_sort_key, sha256
from tests.support.compare import assert_rows_equal, get_executed_plan


def make_digests_df(spark, rows):
    return make_documents_df(spark, rows).select("doc_id", text_digest())


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_smallest_id_per_duplicate_group(spark, batches):
    rows = [
        *make_edge_case_rows(),
        (1, " a"),
        (2, "a"),
        (3, "\t\na"),
        (4, "a "),
        (5, "A"),
    ]
    hashes = [sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for _, text in rows]
    expected = []
    for i, digest in enumerate(hashes):
        group = [j for j in range(len(rows)) if hashes[j] == digest]
        keep_index = min(group, key=lambda j: id_sort_key(rows[j][0]))
        expected.append(
            (rows[i][0], rows[keep_index][0], len(group), keep_index == i, digest)
        )
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows, clashing=True), batches=batches
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest"))]
    assert_rows_equal(result_df.select(columns), expected)


def test_removes_duplicates_and_preserves_all_columns(spark):
    rows = [
        (2, "a b"),
        (1, "a  b"),
        (1, "a  b"),
        (None, "c"),
        (None, "c"),
        (4, ""),
        (3, None),
    ]
    deduplicated_df = drop_exact_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    assert_rows_equal(
        deduplicated_df,
        make_documents_df(spark, [(1, "a  b"), (None, "c"), (3, None)], True).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_exact_duplicates(make_documents_df(spark, []), batches=2).collect() == []
    )


def test_index_persists_and_batch_replay_is_idempotent(spark, tmp_path):
    def add_batch(batch_id, rows):
        index = DigestIndex(spark, str(tmp_path), buckets=2, max_segments=2)
        return sorted(
            row.keep_id
            for row in index.add(batch_id, make_digests_df(spark, rows)).collect()
        )

    assert add_batch("monday", [(5, "a"), (6, "b"), (7, "a")]) == [5, 6]
    assert add_batch("tuesday", [(1, "a"), (2, "c")]) == [2]
    assert add_batch("wednesday", [(8, "c"), (9, "d")]) == [9]
    assert add_batch("tuesday", [(1, "a"), (2, "c")]) == [2]
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(0, "b"), (3, "e")]),
        DigestIndex(spark, str(tmp_path)),
    )
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "kept"), [(0, 6, False), (3, 3, True)]
    )


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    valid_df = make_digests_df(spark, [(1, "a"), (2, "b")])
    with pytest.raises(PySparkException):
        index.add(
            "monday",
            valid_df.withColumn(
                "doc_id", F.raise_error("made-up failure").cast("long")
            ),
        )
    assert index.entries().isEmpty()
    assert index.add("monday", valid_df).count() == 2


def test_only_the_new_batch_is_shuffled_and_sorted(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    for day in range(2):
        index.add(
            str(day), make_digests_df(spark, [(n, f"{day} {n}") for n in range(40)])
        )
    with bucketed_join_settings(spark, 4):
        plan = get_executed_plan(
            index.unseen(make_digests_df(spark, [(1, "new"), (2, "0 2")])), capsys
        )
    assert len(re.findall(r"SortMergeJoin .*LeftAnti", plan)) == 2
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1

    keep_ids_df = index.with_keep_ids(
        make_digests_df(spark, [(1, "new"), (2, "0 7")])
    ).drop("digest")
    assert_rows_equal(keep_ids_df, [(1, None), (2, 7)])
    assert get_executed_plan(keep_ids_df, capsys).count("Exchange") == 1
