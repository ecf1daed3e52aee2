"""Test the export queries against in-memory reference implementations."""

import csv
import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mirrorhouse.plans.exports import queries
from mirrorhouse.plans.mirror.queries import load_large_csv
from mirrorhouse.plans.exports.quality import check_referential_integrity
from mirrorhouse.sources.records import unpack_archives
from tests.support import values
from tests.support.builders import make_archives_df, make_csv_zip
from tests.support.compare import assert_rows_equal, table_rows
from tests.support.exports import archives, archives_by_pair, readable


def snapshot_pairs(data_dir):
    previous = {a.pair: a for a in readable(data_dir, "dhub_previous")}
    return [
        (previous[a.pair], a)
        for a in readable(data_dir, "dhub_current")
        if a.pair in previous
    ]


def test_archive_members(spark, data_dir):
    expected = [
        (*a.key, member_no, member.filename, member.file_size, member is a.first)
        for a in archives(data_dir)
        for member_no, member in enumerate(a.members, start=1)
    ]
    assert_rows_equal(queries.archive_members(spark, data_dir), expected)


def test_count_archive_records(spark, data_dir):
    expected = [
        (
            *a.key,
            None if a.intact_csvs is None else len(a.intact_csvs),
            a.counted_records,
        )
        for a in archives(data_dir)
    ]
    assert_rows_equal(queries.count_archive_records(spark, data_dir), expected)


def test_row_count_agreement(spark, data_dir):
    expected = []
    for a in archives(data_dir):
        compared_count = None if a.padded is None else len(a.padded)
        counts = a.counted_records, a.header and len(a.well_formed), compared_count
        expected.append((*a.key, *counts, None not in counts and len(set(counts)) == 1))
    assert_rows_equal(queries.row_count_agreement(spark, data_dir), expected)


def test_unpack_all_csvs(spark, data_dir):
    files = {}
    for a in sorted(archives(data_dir), key=lambda a: a.file_name):
        for name, data in a.intact_csvs or []:
            metadata = a.file_name, name, len(data), hashlib.md5(data).hexdigest()
            files[a.site, a.folder, name.split("/")[-1]] = metadata
    assert_rows_equal(
        queries.unpack_all_csvs(spark, data_dir), [k + v for k, v in files.items()]
    )


def test_read_archive_rows(spark, data_dir):
    expected = [
        (*a.pair, record_no, [text or None for text in record])
        for a in readable(data_dir, "dhub_current")
        for record_no, record in enumerate(a.records, start=1)
        if len(record) == len(a.header)
    ]
    assert_rows_equal(queries.read_archive_rows(spark, data_dir), expected)


def test_quarantine_malformed_records(spark, data_dir):
    expected = [
        (
            *a.key,
            record_no,
            "short" if len(record) < width else "overlong",
            width,
            record,
        )
        for a in readable(data_dir)
        for record_no, record in enumerate(a.records, start=1)
        if len(record) != (width := len(a.header))
    ]
    assert_rows_equal(queries.quarantine_malformed_records(spark, data_dir), expected)


def test_read_text_tables(spark, data_dir):
    expected = [
        (
            *a.pair,
            record_no,
            ["" if values.is_missing(text) else text for text in record],
        )
        for a in archives(data_dir, "edw")
        for record_no, record in enumerate(a.padded or [], start=1)
    ]
    assert_rows_equal(queries.read_text_tables(spark, data_dir), expected)


def test_infer_column_types(spark, data_dir):
    expected = [
        (*a.pair, col_idx + 1, name, dtype, sum(map(bool, a.column(col_idx))))
        for a in readable(data_dir, "dhub_current")
        for col_idx, (name, dtype) in enumerate(zip(a.header, a.types))
    ]
    assert_rows_equal(queries.infer_column_types(spark, data_dir), expected)


def test_mirror_column_profile(spark, data_dir):
    expected = []
    for a in readable(data_dir, "dhub_current"):
        for col_idx, name in enumerate(a.header):
            column = a.column(col_idx)
            counts = Counter(filter(None, column))
            top = min(
                counts.items(),
                key=lambda entry: (-entry[1], entry[0]),
                default=(None, None),
            )
            stats = (
                len(column),
                column.count(""),
                len(counts),
                max(map(len, counts), default=None),
            )
            expected.append((*a.pair, col_idx + 1, name, *stats, *top))
    assert_rows_equal(queries.mirror_column_profile(spark, data_dir), expected)


def test_discover_table_keys(spark, data_dir):
    expected = []
    for a in readable(data_dir, "dhub_current"):
        rows, keys = set(map(tuple, a.well_formed)), []
        for key_size in (1, 2, 3) if len(rows) > 1 else ():
            for indices in combinations(range(len(a.header)), key_size):
                is_minimal = not any(set(key) < set(indices) for key in keys)
                if is_minimal and len(
                    {tuple(row[i] for i in indices) for row in rows}
                ) == len(rows):
                    keys.append(indices)
        expected += [
            (
                *a.pair,
                ",".join(str(i + 1) for i in key),
                [a.header[i] for i in key],
                len(rows),
            )
            for key in keys
        ]
    assert_rows_equal(queries.discover_table_keys(spark, data_dir), expected)


@pytest.mark.parametrize("min_share", [0.3, 0.9])
def test_find_type_outliers(spark, data_dir, min_share):
    expected = []
    for a in readable(data_dir, "dhub_current"):
        well_formed = [
            (n, r) for n, r in enumerate(a.records, start=1) if len(r) == len(a.header)
        ]
        for col_idx, name in enumerate(a.header):
            cells = [
                (n, record[col_idx]) for n, record in well_formed if record[col_idx]
            ]
            outliers = {
                dtype: [
                    cell for cell in cells if not values.is_castable(cell[1], dtype)
                ]
                for dtype in ("boolean", "bigint", "double", "date", "timestamp")
            }
            dtype = min(outliers, key=lambda dtype: len(outliers[dtype]))
            if cells and (len(cells) - len(outliers[dtype])) / len(cells) >= min_share:
                expected += [
                    (*a.pair, col_idx + 1, name, dtype, *cell)
                    for cell in outliers[dtype]
                ]
    assert_rows_equal(queries.find_type_outliers(spark, data_dir, min_share), expected)


def test_find_repeated_records(spark, data_dir):
    record_numbers = defaultdict(list)
    for a in readable(data_dir):
        for record_no, record in enumerate(a.records, start=1):
            if len(record) == len(a.header):
                record_numbers[*a.key, tuple(record)].append(record_no)
    expected = [
        (*key, len(nums), nums[0], nums[-1])
        for key, nums in record_numbers.items()
        if len(nums) > 1
    ]
    assert_rows_equal(queries.find_repeated_records(spark, data_dir), expected)


def test_check_table_references(spark, data_dir):
    id_columns = defaultdict(dict)
    for a in readable(data_dir, "dhub_current"):
        for name in {col_name.lower() for col_name in a.header}:
            if name.endswith("id") and (
                ids := Counter(filter(None, a.column_named(name)))
            ):
                id_columns[a.site, name][a.file_name] = ids
    expected = []
    for (site, name), tables in id_columns.items():
        parent_candidates = [
            (-len(i), i.total(), file)
            for file, i in tables.items()
            if len(i) >= 0.9 * i.total()
        ]
        parent = min(parent_candidates)[-1] if parent_candidates else None
        for file_name, ids in tables.items():
            orphan_counts = [
                count
                for value, count in ids.items()
                if value not in tables.get(parent, ())
            ]
            orphan_stats = (
                (sum(orphan_counts), len(orphan_counts)) if parent else (None, None)
            )
            if file_name != parent and len(tables) > 1:
                expected.append(
                    (
                        site,
                        file_name,
                        name,
                        parent,
                        ids.total(),
                        len(ids),
                        *orphan_stats,
                    )
                )
    assert_rows_equal(queries.check_table_references(spark, data_dir), expected)


def test_parent_is_null_when_no_table_has_id_as_key(spark):
    # Synthetic site with no users table, so UserId has no parent table.
    files = {
        "Quizzes.zip": make_csv_zip("QuizId\n1\n2"),
        "Attempts.zip": make_csv_zip("QuizId,UserId\n1,7\n3,7\n3,8"),
        "Posts.zip": make_csv_zip("PostId,UserId\n1,9\n2,9\n3,9"),
    }
    assert_rows_equal(
        check_referential_integrity(
            unpack_archives(make_archives_df(spark, files))
        ).drop("site", "folder"),
        [
            ("Attempts.zip", "quizid", "Quizzes.zip", 3, 2, 2, 1),
            ("Attempts.zip", "userid", None, 3, 2, None, None),
            ("Posts.zip", "userid", None, 3, 1, None, None),
        ],
    )


def test_detect_csv_dialect_finds_the_standard_dialect(spark, data_dir):
    result = queries.detect_csv_dialect(spark, data_dir)
    expected = [(*a.key, ",", '"', True, len(a.header)) for a in readable(data_dir)]
    assert_rows_equal(result.drop("uses_quotes", "consistency"), expected)


def test_plan_refresh(spark, data_dir):
    previous = archives_by_pair(data_dir, "dhub_previous")
    current = archives_by_pair(data_dir, "dhub_current")
    removed = [a for pair, a in previous.items() if pair not in current]
    expected = [(*a.pair, a.md5, None, "removed", None) for a in removed]
    for pair, new in current.items():
        old = previous.get(pair)
        if old is None:
            old_names = [
                a.file_name for a in removed if (a.site, a.md5) == (new.site, new.md5)
            ]
            expected.append(
                (*pair, None, new.md5, "added", min(old_names, default=None))
            )
            continue
        change_type = (
            "repacked"
            if old.header and new.header and old.data == new.data
            else "changed"
        )
        change_type = "unchanged" if old.md5 == new.md5 else change_type
        expected.append((*pair, old.md5, new.md5, change_type, None))
    assert_rows_equal(queries.plan_refresh(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    expected = []
    for old, new in snapshot_pairs(data_dir):
        for name in {col_name.lower() for col_name in old.header + new.header}:
            columns = old.column_named(name), new.column_named(name)
            old_type, new_type = (
                None if texts is None else values.infer_column_type(texts)
                for texts in columns
            )
            if old_type != new_type:
                drift = (
                    "added"
                    if old_type is None
                    else "removed" if new_type is None else "retyped"
                )
                expected.append((*new.pair, name, drift, old_type, new_type))
    assert_rows_equal(queries.schema_drift(spark, data_dir), expected)


def test_snapshot_row_changes(spark, data_dir):
    expected = []
    for old, new in snapshot_pairs(data_dir):
        shared_cols = [name for name in dict.fromkeys(new.header) if name in old.header]
        old_counts, new_counts = (
            Counter(zip(*(a.column(a.header.index(name)) for name in shared_cols)))
            for a in (old, new)
        )
        changed = [
            row for row in old_counts | new_counts if old_counts[row] != new_counts[row]
        ]
        expected += [
            (*new.pair, row, old_counts[row], new_counts[row]) for row in changed
        ]
    assert_rows_equal(queries.snapshot_row_changes(spark, data_dir), expected)


def parse_large_files(data_dir):
    """Yield ``(file name, header, records)`` for each non-blank file.

    Each record is ``(first line number, fields)``, where fields is None if it is malformed.
    """
    records_by_file = defaultdict(list)
    for line in sorted(
        table_rows(data_dir, "csv_lines"), key=lambda line: line.line_no
    ):
        records = records_by_file[line.file_name]
        if records and records[-1][1].count('"') % 2:
            records[-1][1] += "\n" + line.line_text
        else:
            records.append(
                [line.line_no, line.line_text.removeprefix("" if records else "\ufeff")]
            )

    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
    for name, records in records_by_file.items():
        parsed = []
        for line_no, text in records:
            if text := text.removesuffix("\r"):
                is_valid = re.fullmatch(f"{field_pattern}(?:,{field_pattern})*+", text)
                parsed.append((line_no, next(csv.reader([text])) if is_valid else []))
        if parsed:
            (_, header), *rows = parsed
            yield name, header, [
                (n, row if len(row) == len(header) else None) for n, row in rows
            ]


def test_parse_large_csv(spark, data_dir):
    expected = [
        (
            name,
            record_no,
            line_no,
            row is not None,
            row and [text or None for text in row],
        )
        for name, _, records in parse_large_files(data_dir)
        for record_no, (line_no, row) in enumerate(records, start=1)
    ]
    assert_rows_equal(queries.parse_large_csv(spark, data_dir), expected)


def test_load_large_csv(spark, data_dir):
    expected = []
    for name, header, records in parse_large_files(data_dir):
        rows = [row for _, row in records if row]
        for col_idx, column in enumerate(header):
            texts = [row[col_idx] for row in rows]
            dtype = values.infer_column_type(texts)
            distinct = {values.typed(text, dtype) for text in texts if text}
            counts = len(rows), texts.count(""), len(distinct), len(records) - len(rows)
            expected.append((name, col_idx + 1, column, dtype, *counts))
    assert_rows_equal(load_large_csv(spark, data_dir), expected)
