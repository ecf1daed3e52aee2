"""Test the reconciliation queries against in-memory reference implementations."""

import hashlib
import re
from collections import Counter
from decimal import Decimal
from functools import cache

import pytest

from mirrorhouse.plans.reconcile import queries
from mirrorhouse.sources.tables import POST_COLUMNS
from mirrorhouse.streaming.queries import stream_diff_text_tables
from tests.support import values
from tests.support.compare import assert_rows_equal, table_rows
from tests.support.exports import archives, archives_by_pair

TABLES_BY_SOURCE = {"from_EDW": "edw_posts", "from_DHUB": "dhub_posts"}
HTML_COLUMN_INDICES = {POST_COLUMNS.index("body")}


def singles(left, right) -> list[tuple]:
    counts = Counter([*left, *right])
    sides = zip(TABLES_BY_SOURCE, (left, right))
    return sorted(
        (row, source) for source, rows in sides for row in rows if counts[row] == 1
    )


def archive_pairs(data_dir):
    """Yield each EDW archive, its matching DHUB archive, and their aligned rows if comparable."""
    dhub_archives = archives_by_pair(data_dir, "dhub_current")
    for left in archives(data_dir, "edw"):
        right, aligned = dhub_archives.get(left.pair), None
        if (
            right
            and None not in (left.padded, right.padded)
            and {*left.header} <= {*right.header}
        ):
            column_indices = [right.header.index(name) for name in left.header]
            normalized = values.normalize_rows(right.padded)
            reordered = [tuple(row[i] for i in column_indices) for row in normalized]
            aligned = values.normalize_rows(left.padded), reordered
        yield left, right, aligned


def test_reconcile_exports(spark, data_dir):
    expected = []
    for left, right, aligned in archive_pairs(data_dir):
        counts = [
            len(a.padded) if a and a.padded is not None else None for a in (left, right)
        ]
        count_delta = None if None in counts else counts[0] - counts[1]
        is_unreadable = any(
            a and a.status != "no_csv" and a.padded is None for a in (left, right)
        )
        has_diff = bool(count_delta and aligned and singles(*aligned))
        failed = is_unreadable or bool(count_delta and not aligned)
        expected.append((*left.pair, *counts, count_delta, has_diff, failed))
    assert_rows_equal(queries.reconcile_exports(spark, data_dir), expected)


def test_reconcile_diff_files(spark, data_dir):
    expected = [
        (*left.pair, row_no, *diff_row)
        for left, _, aligned in archive_pairs(data_dir)
        if aligned and len(aligned[0]) != len(aligned[1])
        for row_no, diff_row in enumerate(singles(*aligned), start=1)
    ]
    assert_rows_equal(queries.reconcile_diff_files(spark, data_dir), expected)


def test_reconcile_all_rows(spark, data_dir):
    expected = []
    for left, _, aligned in archive_pairs(data_dir):
        if aligned:
            diff_counts = Counter(source for _, source in singles(*aligned))
            has_equal_count_diff = bool(diff_counts) and len(aligned[0]) == len(
                aligned[1]
            )
            expected.append(
                (
                    *left.pair,
                    *map(len, aligned),
                    *(diff_counts[s] for s in TABLES_BY_SOURCE),
                    has_equal_count_diff,
                )
            )
    assert_rows_equal(queries.reconcile_all_rows(spark, data_dir), expected)


def test_reconcile_with_options(spark, data_dir):
    def normalize_archive(archive, column_names) -> tuple[list[str], list[tuple]]:
        html_columns, columns = [], []
        for name in column_names:
            texts = [row[archive.header.index(name)] for row in archive.padded]
            is_html = name in ("Body", "Thread") or any(
                map(values.looks_like_html, texts)
            )
            normalize = values.html_text if is_html else values.fold
            columns.append(
                ["" if text in ("NULL", "N/A") else normalize(text) for text in texts]
            )
            html_columns += [name] * is_html
        return html_columns, list(zip(*columns))

    expected = []
    for left, right, aligned in archive_pairs(data_dir):
        if aligned:
            html_columns, rows = zip(
                normalize_archive(left, left.header),
                normalize_archive(right, left.header),
            )
            diff_counts = Counter(source for _, source in singles(*rows))
            expected.append(
                (
                    *left.pair,
                    *html_columns,
                    *map(len, rows),
                    *(diff_counts[s] for s in TABLES_BY_SOURCE),
                )
            )
    assert_rows_equal(queries.reconcile_with_options(spark, data_dir), expected)


def test_approx_export_overlap(spark, data_dir):
    rows = queries.approx_export_overlap(spark, data_dir).collect()
    estimates = {(row.site, row.file_name): row.overlap for row in rows}
    exact = {}
    for left, _, aligned in archive_pairs(data_dir):
        if aligned:
            a, b = map(set, aligned)
            exact[left.pair] = len(a & b) / len(a | b) if a | b else 1
    assert estimates == pytest.approx(exact, abs=0.03)
    assert all(estimates[pair] == 1 for pair, overlap in exact.items() if overlap == 1)


def test_reconcile_extract_csvs(spark, data_dir):
    input_archives = [
        a for left, right, _ in archive_pairs(data_dir) for a in (left, right) if a
    ]
    counts_by_site = Counter(a.site for a in input_archives)
    expected = []
    for a in input_archives:
        if not a.header:
            metadata = a.status, None, None, None
        elif a.first.filename.startswith("/") or ".." in a.first.filename.split("/"):
            metadata = "unsafe_path", a.first.filename, None, None
        else:
            metadata = (
                "saved",
                a.first.filename,
                len(a.data),
                hashlib.md5(a.data).hexdigest(),
            )
        expected.append((*a.key, *metadata, counts_by_site[a.site]))
    assert_rows_equal(queries.reconcile_extract_csvs(spark, data_dir), expected)


def test_pair_archives(spark, data_dir):
    edw_archives = archives_by_pair(data_dir, "edw")
    dhub_archives = archives_by_pair(data_dir, "dhub_current")
    expected = []
    for pair in edw_archives | dhub_archives:
        left, right, schema_diff = (
            edw_archives.get(pair),
            dhub_archives.get(pair),
            [None] * 3,
        )
        if left and right and left.header and right.header:
            a, b = (list(dict.fromkeys(side.header)) for side in (left, right))
            is_reordered = [n for n in a if n in b] != [n for n in b if n in a]
            schema_diff = (
                [n for n in a if n not in b],
                [n for n in b if n not in a],
                is_reordered,
            )
        presence = "both" if left and right else "edw_only" if left else "dhub_only"
        expected.append((*pair, presence, *schema_diff))
    assert_rows_equal(queries.pair_archives(spark, data_dir), expected)


@cache
def raw_posts(data_dir) -> list[dict[int, tuple]]:
    """Return each source's rows keyed by row number, in file order."""
    sides = [
        sorted(table_rows(data_dir, t), key=lambda row: row.row_no)
        for t in TABLES_BY_SOURCE.values()
    ]
    return [
        {r.row_no: tuple(getattr(r, c) for c in POST_COLUMNS) for r in rows}
        for rows in sides
    ]


@cache
def normal_posts(data_dir, detect: bool = False) -> list[dict[int, tuple]]:
    return [
        dict(
            zip(
                side,
                values.normalize_rows(
                    list(side.values()), None if detect else HTML_COLUMN_INDICES
                ),
            )
        )
        for side in raw_posts(data_dir)
    ]


def unmatched_posts(data_dir, detect: bool = False):
    return singles(*(side.values() for side in normal_posts(data_dir, detect)))


def raw_posts_by_id(data_dir):
    return [
        {row[0]: row for row in side.values() if not values.is_missing(row[0])}
        for side in raw_posts(data_dir)
    ]


def test_detect_html_columns(spark, data_dir):
    expected = []
    for source, side in zip(TABLES_BY_SOURCE, raw_posts(data_dir)):
        for column_index, name in enumerate(POST_COLUMNS):
            html_row_nos = [
                row_no
                for row_no, row in side.items()
                if values.looks_like_html(row[column_index])
            ]
            is_detected = bool(set(html_row_nos) & set(list(side)[:10]))
            expected.append(
                (
                    source,
                    name,
                    is_detected,
                    len(html_row_nos),
                    min(html_row_nos, default=None),
                )
            )
    assert_rows_equal(queries.detect_html_columns(spark, data_dir), expected)


def test_normalize_text_table(spark, data_dir):
    expected = [
        (row_no, *row) for row_no, row in normal_posts(data_dir, detect=True)[0].items()
    ]
    assert_rows_equal(queries.normalize_text_table(spark, data_dir), expected)


def test_diff_text_tables(spark, data_dir):
    numbered_rows = enumerate(unmatched_posts(data_dir, detect=True), start=1)
    expected = [(row_no, *row, source) for row_no, (row, source) in numbered_rows]
    assert_rows_equal(queries.diff_text_tables(spark, data_dir), expected)


def test_stream_diff_text_tables(spark, data_dir):
    expected = [(*row, source) for row, source in unmatched_posts(data_dir)]
    assert_rows_equal(stream_diff_text_tables(spark, data_dir), expected)


def test_diff_with_repeats(spark, data_dir):
    left, right = (Counter(side.values()) for side in normal_posts(data_dir))
    expected = [
        (*row, left[row], right[row]) for row in left | right if left[row] != right[row]
    ]
    assert_rows_equal(queries.diff_with_repeats(spark, data_dir), expected)


def test_reconcile_by_course(spark, data_dir):
    sides = normal_posts(data_dir, detect=True)
    left, right = (Counter(row[1] for row in side.values()) for side in sides)
    diff_counts = Counter(
        (row[1], source) for row, source in unmatched_posts(data_dir, detect=True)
    )
    expected = [
        (
            c,
            left[c],
            right[c],
            left[c] - right[c],
            *(diff_counts[c, source] for source in TABLES_BY_SOURCE),
        )
        for c in left | right
    ]
    assert_rows_equal(queries.reconcile_by_course(spark, data_dir), expected)


def test_approx_column_distincts(spark, data_dir):
    rows = queries.approx_column_distincts(spark, data_dir).collect()
    estimates = {row[0]: row[1:] for row in rows}
    assert set(estimates) == set(POST_COLUMNS)
    for column_index, name in enumerate(POST_COLUMNS):
        left, right = (
            {
                row[column_index]
                for row in side.values()
                if not values.is_missing(row[column_index])
            }
            for side in raw_posts(data_dir)
        )
        exact = len(left), len(right), len(left | right)
        assert estimates[name] == pytest.approx(exact, rel=0.05)


def test_pair_similar_diff_rows(spark, data_dir):
    unmatched_rows = {row for row, _ in unmatched_posts(data_dir)}
    left, right = (
        {
            row_no: {
                (column_index, word)
                for column_index, text in enumerate(row)
                for word in text.split()
            }
            for row_no, row in side.items()
            if row in unmatched_rows and any(row)
        }
        for side in normal_posts(data_dir)
    )
    expected = [
        (i, j, similarity)
        for i, a in left.items()
        for j, b in right.items()
        if (similarity := len(a & b) / len(a | b)) >= 0.7
    ]
    assert_rows_equal(queries.pair_similar_diff_rows(spark, data_dir), expected)


def test_diff_by_post_id(spark, data_dir):
    left, right = (
        {row[0]: (row_no, row) for row_no, row in side.items() if row[0]}
        for side in normal_posts(data_dir)
    )
    expected = [
        (key, "edw_only", None, left[key][0], None) for key in left.keys() - right
    ]
    expected += [
        (key, "dhub_only", None, None, right[key][0]) for key in right.keys() - left
    ]
    for key in left.keys() & right:
        (left_row_no, a), (right_row_no, b) = left[key], right[key]
        if changed_columns := [
            name for name, x, y in zip(POST_COLUMNS, a, b) if x != y
        ]:
            expected.append(
                (key, "changed", changed_columns, left_row_no, right_row_no)
            )
    assert_rows_equal(queries.diff_by_post_id(spark, data_dir), expected)


def classify_mismatch(column_name, a, b):
    if a == b:
        return "identical"
    if values.is_missing(a) and values.is_missing(b):
        return "missing_token"
    if values.normalize(a) == values.normalize(b):
        return "case_or_space"
    if column_name == "body" and values.normalize(a, html=True) == values.normalize(
        b, html=True
    ):
        return "markup"
    both_numeric = all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x or "") for x in (a, b))
    if both_numeric and Decimal(a) == Decimal(b):
        return "number_format"
    if values.instant(a) and values.instant(a) == values.instant(b):
        return "time_format"
    return "different"


def test_column_mismatch_causes(spark, data_dir):
    left, right = raw_posts_by_id(data_dir)
    counts = Counter(
        (name, classify_mismatch(name, a, b))
        for key in left.keys() & right
        for name, a, b in zip(POST_COLUMNS[1:], left[key][1:], right[key][1:])
    )
    expected = [(*cause, count) for cause, count in counts.items()]
    assert_rows_equal(queries.column_mismatch_causes(spark, data_dir), expected)


def test_repair_warehouse_posts(spark, data_dir):
    left, right = raw_posts_by_id(data_dir)
    expected = [(*left[key], "retained") for key in left.keys() - right]
    expected += [(*right[key], "inserted") for key in right.keys() - left]
    for key in left.keys() & right:
        a, b = values.normalize_rows([left[key], right[key]], HTML_COLUMN_INDICES)
        expected.append(
            (*left[key], "unchanged") if a == b else (*right[key], "updated")
        )
    assert_rows_equal(queries.repair_warehouse_posts(spark, data_dir), expected)


def test_learn_row_matching_classifies_all_rows_with_missing_ids(spark, data_dir):
    sides = dict(zip(TABLES_BY_SOURCE, raw_posts(data_dir)))
    links = queries.learn_row_matching(spark, data_dir).collect()
    keyless_rows = [
        (source, row_no)
        for source, side in sides.items()
        for row_no, row in side.items()
        if values.is_missing(row[0])
    ]
    assert_rows_equal([(link.source, link.row_no) for link in links], keyless_rows)
    for link in (link for link in links if link.status == "linked"):
        [other_side] = [side for source, side in sides.items() if source != link.source]
        key = other_side[link.matched_row_no][0]
        assert link.postid == (None if values.is_missing(key) else key)
