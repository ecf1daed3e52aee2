"""Tests that chunked reads of archives and lines match whole-file reads.

All files are synthetic, and some are deliberately corrupt.
"""

import csv
import io
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from mirrorhouse.operators.inference import infer_types
from mirrorhouse.plans.exports.dialects import detect_dialects, with_dialects
from mirrorhouse.plans.exports.inventory import build_inventory
from mirrorhouse.plans.exports.rows import read_archive_table
from mirrorhouse.session import temporary_settings
from mirrorhouse.sources import zipped
from mirrorhouse.sources.archives import list_archives, visit_files
from mirrorhouse.sources.lines import count_line_records, parse_lines, read_lines
from mirrorhouse.sources.records import unpack_archives
from mirrorhouse.sources.tables import SCHEMAS
from tests.support.builders import (
    make_archives_df,
    make_csv_text,
    make_csv_zip,
    write_files,
    make_bad_checksum_zip,
    make_zip,
)
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import TEXTS

csv_like = st.lists(
    st.sampled_from(['"', ",", "\n", "\r\n", "a", " "]), max_size=30
).map("".join)


def split_into_chunks(data, chunk_size):
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(csv_like, st.integers(1, 9))
def test_record_boundaries_match_csv_module(text, chunk_size):
    text += "z"
    records = [
        record
        for block in zipped.iter_record_blocks(split_into_chunks(text, chunk_size))
        for record in block
    ]
    expected = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    assert [next(csv.reader([record])) for record in records] == expected


@settings(max_examples=500, deadline=None, database=None)
@given(csv_like, st.integers(1, 9))
def test_unquoted_lines_are_counted_across_chunks(text, chunk_size):
    lines = list(io.BytesIO(text.encode()))
    expected = sum(b"".join(lines[:n]).count(b'"') % 2 == 0 for n in range(len(lines)))
    assert (
        zipped.count_unquoted_lines(split_into_chunks(text.encode(), chunk_size))
        == expected
    )


def test_blocks_preserve_record_numbers_and_late_corruption_invalidates_archive(spark):
    rng = Random(2)
    rows = [[str(n), rng.choice(TEXTS)] for n in range(1, 3000)]
    text = make_csv_text([["n", "text"], *rows])
    files = {
        "good.zip": make_csv_zip(text),
        "checksum.zip": make_bad_checksum_zip(text),
        "encoding.zip": make_csv_zip(text.encode() + b"\xff"),
    }
    unpacked = unpack_archives(make_archives_df(spark, files), block_bytes=500)
    assert unpacked.readable.first().block_count > 50
    expected = [
        ("good.zip", record_no, row) for record_no, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(
        unpacked.records().select("file_name", "record_no", "fields"), expected
    )


def test_large_archive_is_parsed_by_multiple_tasks(spark):
    rng = Random(3)
    text = "a,b\n" + "".join(f"{n},{rng.randbytes(60).hex()}\n" for n in range(150_000))
    records_df = unpack_archives(
        make_archives_df(spark, {"large.zip": make_csv_zip(text)})
    ).records()
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 100_000


def test_list_archives_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    files = {
        "_a b%20.zip": make_csv_zip("x\n1\n"),
        "empty.zip": b"",
        "no.ZIP": b"",
        "short.zip": b"PK",
    }
    folder = write_files(tmp_path / "in [1] %41", files)
    write_files(tmp_path / folder / "nested.zip", files)
    archives_df = list_archives(spark, folder)
    assert_rows_equal(
        unpack_archives(archives_df).files.select("file_name", "status"),
        [
            ("_a b%20.zip", "readable"),
            ("empty.zip", "unreadable"),
            ("short.zip", "unreadable"),
        ],
    )
    in_memory_df = make_archives_df(spark, files).filter("file_name != 'no.ZIP'")
    expected = build_inventory(in_memory_df).drop("site").collect()
    assert_rows_equal(build_inventory(archives_df).drop("site"), expected)


def test_stored_archive_without_members_has_no_csv_status(spark, tmp_path):
    archives_df = list_archives(
        spark, write_files(tmp_path / "in", {"bare.zip": make_zip()})
    )
    assert unpack_archives(archives_df).files.first().status == "no_csv"


def test_list_archives_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_archives(spark, str(tmp_path / "typo"))


def test_infers_column_types_for_archive_table(spark):
    text = (
        "Id,a.b,At,Code,Late\n"
        + "1,true,2024-01-02T03:04:05+01:00,007,1\n" * 500
        + ",,,,x\n"
    )
    raw_df = read_archive_table(
        unpack_archives(make_archives_df(spark, {"t.zip": make_csv_zip(text)})), "t.zip"
    )
    typed_df = infer_types(raw_df)
    assert typed_df.columns == ["Id", "a.b", "At", "Code", "Late"]
    column_types = [dtype for _, dtype in typed_df.dtypes]
    assert column_types == ["bigint", "boolean", "timestamp_ntz", "string", "string"]
    assert typed_df.count() == 501
    assert str(typed_df.first().At) == "2024-01-02 02:04:05"


def test_detects_and_loads_non_default_dialects(spark):
    rows = [
        [str(n), f'it\'s; a|b, "c"\t{n}', "x\ny" if n % 4 == 0 else "1,5"]
        for n in range(20)
    ]
    files = {}
    expected_dialects = []
    expected_records = []
    for delimiter in ",;\t|":
        for quote in "\"'":
            for header in ([["id", "text", "amount"]], []):
                name = f"{len(files)}.zip"
                files[name] = make_csv_zip(
                    make_csv_text(header + rows, delimiter=delimiter, quotechar=quote)
                )
                expected_dialects.append(
                    (name, delimiter, quote, bool(header), 3, True)
                )
                columns = header[0] if header else ["column0", "column1", "column2"]
                expected_records += [(name, columns, row) for row in rows]
    archives_df = make_archives_df(spark, files)
    assert_rows_equal(
        detect_dialects(archives_df).drop("site", "folder", "consistency"),
        expected_dialects,
    )
    unpacked = unpack_archives(with_dialects(archives_df))
    records_df = unpacked.records(unpacked.readable)
    assert_rows_equal(
        records_df.select("file_name", "header", "fields"), expected_records
    )


def test_assumes_header_unless_first_record_looks_like_data(spark):
    with_header = [
        "Name,Role,\nAnn,Tutor,\nBo,Marker,",
        ",Name,Role\n0,Ann,Tutor\n1,Bo,Marker",
        "Name,Role,Name\nAnn,Tutor,A\nBo,Marker,B",
        "Course,2023,2024\nArt,1500,2024\nDance,2600,17",
        "Id,1,2\n7,1,0\n8,2,2",
        "Name,Role\nAnn,Tutor\nName,Role",
        "Name,Role",
    ]
    without_header = [
        "Ann,Tutor\nBo,Marker\nCy,Tutor",
        "7,NULL,x\n8,1.5,y",
        "2023,a\n2024,b",
    ]
    files = {
        f"{n}.zip": make_csv_zip(text)
        for n, text in enumerate(with_header + without_header)
    }
    dialects_df = detect_dialects(make_archives_df(spark, files)).select(
        "file_name", "has_header"
    )
    assert_rows_equal(
        dialects_df, [(name, n < len(with_header)) for n, name in enumerate(files)]
    )


def test_oversized_record_raises_instead_of_setting_status(spark, monkeypatch):
    monkeypatch.setattr(zipped, "MAX_VALUE_BYTES", 50)
    monkeypatch.setattr("mirrorhouse.sources.lines.MAX_VALUE_BYTES", 50)
    text = 'v\n1\n"' + "long\n" * 99 + '"'
    with pytest.raises(zipped.RecordTooLongError, match="record 2 ") as exc_info:
        list(zipped.iter_record_blocks(split_into_chunks(text, 9)))
    assert not isinstance(exc_info.value, zipped.CORRUPT_ARCHIVE_ERRORS)
    lines = [(n, "f.csv", line) for n, line in enumerate(text.split("\n"), start=1)]
    with pytest.raises(PySparkException, match="f.csv: the record at line 3 "):
        parse_lines(spark.createDataFrame(lines, SCHEMAS["csv_lines"]))


def test_large_archives_are_assigned_to_separate_tasks(spark):
    files = {f"{n}.zip": bytes(1000 if n % 8 == 0 else 1) for n in range(40)}
    archives_df = make_archives_df(spark, files).coalesce(1)
    sizes_df = visit_files(
        archives_df, lambda stream, _: [{"n": len(stream.read())}], "n int"
    )
    partition_ids = sizes_df.filter("n > 1").select(F.spark_partition_id()).collect()
    assert len(set(partition_ids)) == 5


def test_single_free_text_column_is_not_split_on_commas(spark):
    files = {
        "prose.zip": make_csv_zip("note\n" + "yes, really\nno\n" * 5),
        "stray.zip": make_csv_zip("note\n" + "no\n" * 20 + "yes,overlong\n"),
    }
    dialects_df = detect_dialects(make_archives_df(spark, files)).select(
        "file_name", "delimiter"
    )
    assert_rows_equal(dialects_df, [("prose.zip", ";"), ("stray.zip", ",")])


@pytest.mark.parametrize("span_bits", [(), (1, 1, 1), (3, 2)])
def test_line_parsing_is_independent_of_span_size(spark, span_bits):
    rng = Random(4)
    rows = [[rng.choice([*TEXTS, "\n" * 20]) for _ in range(2)] for _ in range(200)]
    lines = make_csv_text([["a", "b"], *rows]).split("\n")[:-1]
    numbered_lines = [(n - 50, "f.csv", line) for n, line in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rng.sample(numbered_lines, len(numbered_lines)), SCHEMAS["csv_lines"]
    )
    records_df = parse_lines(lines_df, span_bits).records.filter("well_formed")
    assert_rows_equal(
        records_df.select("record_no", "fields"), enumerate(rows, start=1)
    )
    assert_rows_equal(
        count_line_records(lines_df, span_bits), [("f.csv", len(lines), 200, False)]
    )


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path):
    rng = Random(5)
    rows = [[str(n), rng.choice([*TEXTS, "\n" * 700])] for n in range(300)]
    large_csv = "\ufeff" + make_csv_text([["n", "text"], *rows])
    files = {"a b+%41.csv": large_csv, "B.CSV": "x\n1", "notes.txt": "x\n2"}
    folder = write_files(
        tmp_path / "in", {name: text.encode() for name, text in files.items()}
    )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with temporary_settings(spark, split_settings):
        lines_df = read_lines(spark, folder)
    expected = [
        ("a b+%41.csv", record_no, row) for record_no, row in enumerate(rows, start=1)
    ]
    records_df = parse_lines(lines_df).records.select("file_id", "record_no", "fields")
    assert_rows_equal(records_df, [*expected, ("B.CSV", 1, ["1"])])
