"""Tests for byte-level deduplication against a brute-force reference, and for level compaction."""

import numpy as np
import pytest

from mirrorhouse.llm.long_matches import MatchConfig
from mirrorhouse.llm.store import bucketed_join_settings
from mirrorhouse.llm.suffix_arrays import (
    SuffixArrayFamily,
    find_anchors,
    remove_repeated_bytes,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    expected_deduplicated_bytes,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_rows_equal, get_executed_plan


@pytest.mark.parametrize(
    "shape, batches", [(MatchConfig(), 3), (MatchConfig(21, 8), 1)]
)
def test_matches_brute_force_reference(spark, shape, batches):
    # Embedding one passage in many contexts creates hot prefix keys at its boundaries.
    skewed_rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(0, 45)} {generate_text(n + 999, 40)}",
        )
        for n in range(100, 500)
    ]
    rows = make_edge_case_rows() + skewed_rows
    expected = expected_deduplicated_bytes(rows, shape.match_bytes)
    docs_df = make_documents_df(spark, rows, clashing=True)
    result = remove_repeated_bytes(docs_df, shape=shape, batches=batches).collect()
    assert_rows_equal(
        [(r.doc_id, r.text, bytes(r.kept_bytes), len(r.spans), r.head) for r in result],
        [(*row, *expected[row], "mine") for row in rows],
    )
    assert all(r.n_bytes == len((r.text or "").encode()) for r in result)
    assert all(r.n_bytes - r.n_removed == len(r.kept_bytes) for r in result)


def test_match_requires_minimum_length_within_one_document(spark):
    a, b, c = (generate_text(seed, 99, "ab cd ef gh ij kl")[:200] for seed in range(3))
    texts = [f"<{a}>", a, f"<{b[:199]}>", f"[{b[:199]}]", c[:100], c[100:], c]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, enumerate(texts)).coalesce(1), batches=1
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"), enumerate([200, 200, 0, 0, 0, 0, 0])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_bytes(make_documents_df(spark, []), batches=2).collect() == []
    )


def test_compacts_levels_geometrically_and_matches_across_batches(spark, tmp_path):
    passage = generate_text(0, 100)
    rows = [
        (
            n,
            generate_text(n, 1200)
            + (passage if n in (1, 5) else generate_text(-n - 9, 100)),
        )
        for n in range(1, 6)
    ]
    level_counts = []
    for row in rows:
        index = SuffixArrayFamily(spark, str(tmp_path), buckets=2)
        assert index.add(f"day {row[0]}", make_documents_df(spark, [row]))
        level_counts.append(len(index.level_sizes()))
    assert level_counts == [1, 1, 2, 1, 2]
    assert not index.add("day 2", make_documents_df(spark, rows))

    expected = expected_deduplicated_bytes(rows, 200)
    result = index.repeated_spans(make_documents_df(spark, rows)).collect()
    assert {r.doc: [span.start for span in r.spans] for r in result} == {
        row[0]: [len(expected[row][0])] for row in (rows[0], rows[4])
    }


def test_level_scan_avoids_shuffle_and_sort(spark, tmp_path, capsys):
    index = SuffixArrayFamily(spark, str(tmp_path), buckets=4)
    for day in range(2):
        index.add(
            str(day), make_documents_df(spark, [(day, generate_text(day + 1, 1300))])
        )
    [merged_level] = tmp_path.glob("level_*")
    with bucketed_join_settings(spark, 4):
        plan = get_executed_plan(index.scan(merged_level.name), capsys)
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_periodic_text_creates_few_index_entries(spark, tmp_path):
    rows = [(1, "-" * 3_000_000), (2, "start " + ("=" * 15 + "b") * 100_000 + " end")]
    index = SuffixArrayFamily(spark, str(tmp_path), buckets=2)
    index.add("only", make_documents_df(spark, rows))
    assert index.level_sizes()[0] < 500
    spans_df = index.repeated_spans(make_documents_df(spark, rows)).select(
        "doc", "spans"
    )
    assert_rows_equal(spans_df, [(1, [(0, 3_000_000)]), (2, [(6, 1_600_006)])])


def test_anchor_depends_only_on_window_content():
    data = np.frombuffer(generate_text(1, 15_000).encode(), np.uint8)

    def get_window_anchors(chunk: np.ndarray) -> np.ndarray:
        anchors, starts = find_anchors(chunk, MatchConfig())
        return np.repeat(anchors, np.diff(starts, append=len(chunk) - 199))

    all_anchors = get_window_anchors(data)
    assert np.array_equal(all_anchors[777:-55], get_window_anchors(data[777:-55]) + 777)
    assert set(all_anchors - np.arange(len(all_anchors))) == set(range(169))
