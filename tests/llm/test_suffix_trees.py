"""Tests for passage deduplication against a brute-force sliding-window reference."""

import numpy as np
import pytest

from mirrorhouse.llm.arrays import records
from mirrorhouse.llm.corpus import keyed_texts
from mirrorhouse.llm.suffix_trees import (
    LEAF_DTYPE,
    Subtrees,
    count_prefixes,
    group_prefixes,
    remove_repeated_passages,
    find_repeated_leaves,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    expected_deduplicated_words,
    split_words,
)
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "options",
    [
        {"window": 20},
        {"window": 3, "waves": 1},
        {"window": 30, "group_leaves": 3000},
        {"window": 20, "group_leaves": 3000, "planned_groups": 2},
    ],
)
def test_matches_brute_force_reference(spark, options):
    rows = make_edge_case_rows()
    expected = expected_deduplicated_words(rows, options["window"])
    result = remove_repeated_passages(
        make_documents_df(spark, rows, clashing=True), **options
    ).collect()
    assert_rows_equal(
        [
            (r.doc_id, r.n_words, r.n_removed, split_words(r.text), r.text is None)
            for r in result
        ],
        [
            (
                row[0],
                n := len(split_words(row[1])),
                n - len(expected[row]),
                expected[row],
                row[1] is None,
            )
            for row in rows
        ],
    )
    assert {(r.doc, r.row, r.cut, r["a.b"]) for r in result} == {("mine",) * 4}


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(2, " x\ty  a b\nc \n z a b c"), (1, "a  b c\n"), (3, "a b"), (4, "c")]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window=3, waves=1
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "spans"),
        [
            (1, "a  b c\n", []),
            (2, " x\ty  z ", [(2, 5), (6, 9)]),
            (3, "a b", []),
            (4, "c", []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_extends_skewed_prefixes_until_within_capacity(spark):
    rows = [
        (doc_id, f"one two three four five {generate_text(doc_id, 15)}")
        for doc_id in range(600)
    ]
    prefixes, counts = count_prefixes(
        keyed_texts(make_documents_df(spark, rows)), 20, capacity=50
    )
    assert counts.sum() == 600 and counts.max() <= 50
    groups = np.searchsorted(group_prefixes(prefixes, counts, 50), prefixes) - 1
    assert groups.min() == 0 and np.bincount(groups, counts).max() <= 50


def test_partition_plan_size_is_bounded(spark):
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(100)]
    texts_df = keyed_texts(make_documents_df(spark, rows))
    prefixes, counts = count_prefixes(texts_df, 20, capacity=1, planned_groups=16)
    assert counts.sum() == 100 * 381 and len(prefixes) <= 4096


@pytest.mark.parametrize("portions", [1, 7, 300])
def test_finds_repeated_leaves_regardless_of_chunking(portions):
    doc_ids = np.random.default_rng(0).permutation(300)
    leaves = records(
        LEAF_DTYPE,
        path=doc_ids % 3,
        fingerprint=doc_ids % 2,
        start=0,
        doc=doc_ids,
        variant=0,
    )
    repeated_leaves = np.concatenate(
        list(find_repeated_leaves(np.array_split(leaves, portions), 21))
    )
    assert sorted(repeated_leaves["doc"]) == list(range(6, 300))


def test_internal_nodes_represent_common_prefixes():
    suffixes = ["1203", "1200", "7", "1203", "13"]
    paths = [int(suffix.ljust(21, "0"), 8) for suffix in suffixes]
    trees = Subtrees(
        records(
            LEAF_DTYPE, path=paths, fingerprint=0, start=0, doc=range(5), variant=0
        ),
        4,
    )
    assert trees.branch_depths.tolist() == [3, 4, 1, 0]
    descendant_docs = [
        sorted(trees.leaves["doc"][trees.below_nodes(depth)[0]]) for depth in (1, 2, 4)
    ]
    assert descendant_docs == [[0, 1, 3, 4], [0, 1, 3], [0, 3]]
    assert trees.leaves["doc"][trees.repeats()].tolist() == [3]


def test_path_collision_with_different_fingerprint_is_not_a_duplicate():
    leaves = records(
        LEAF_DTYPE,
        path=[5, 5, 5],
        fingerprint=[1, 2, 2],
        start=0,
        doc=range(3),
        variant=0,
    )
    trees = Subtrees(leaves, 21)
    assert trees.leaves["doc"][trees.repeats()].tolist() == [2]
