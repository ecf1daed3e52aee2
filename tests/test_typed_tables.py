"""Tests that large tables are processed in batches to bound worker memory. All data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirrorhouse.plans.mirror.combine import combine_sites, load_lines
from mirrorhouse.plans.mirror.refresh import build
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.sinks import typed_tables
from mirrorhouse.sources.tables import SCHEMAS
from tests.support.builders import make_archives_df, make_csv_text, make_csv_zip
from tests.support.compare import assert_rows_equal

MB = 1 << 20


def make_long_texts(start: int, count: int) -> list[str]:
    return [f"{n:x>1000}" for n in range(start, start + count)]


def test_write_part_uses_bounded_memory(tmp_path):
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for start in range(0, 64_000, 1000):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.array([[text] for text in make_long_texts(start, 1000)])

    table = {"location": "t", "header": ["note"], "column_types": ["string"]}
    assert (
        typed_tables._write_part(str(tmp_path), table, 0, generate_batches())[
            "row_count"
        ]
        == 64_000
    )
    assert max(memory_samples) < 24 * MB


@pytest.mark.parametrize("load", [combine_sites, build])
def test_large_part_preserves_row_order_and_late_non_canonical_value(
    spark, tmp_path, load
):
    rows = [(f"{n}.5", text) for n, text in enumerate(make_long_texts(0, 24_000))]
    rows[15_000] = ("101.10", "the only price that its type spells differently")
    mirror = Mirror(spark, str(tmp_path))
    load(
        mirror,
        make_archives_df(
            spark, {"T.zip": make_csv_zip(make_csv_text([("price", "note"), *rows]))}
        ),
    )

    [path] = Path(mirror.root, "tables").rglob("part-*.parquet")
    part_file = pq.ParquetFile(path)
    assert (
        max(part_file.read_row_group(n).nbytes for n in range(part_file.num_row_groups))
        < 8 * MB
    )
    tables_df = mirror.tables().selectExpr("site", "location", "array(0, 1) AS places")
    text_df = typed_tables.read_tables(
        tables_df, mirror.root, {"price": "string", "note": "string"}
    )
    assert text_df.select("price", "note").collect() == rows
    assert mirror.verified_entries().first().stored.row_count == len(rows)


def test_parts_written_by_same_task_do_not_mix_records(spark, tmp_path):
    tables_df = spark.createDataFrame(
        [(name, name, 29, ["n"], ["bigint"]) for name in "abc"],
        ["file_id", "location", "text_size", "header", "column_types"],
    )
    offsets = {"a": [*range(10), *range(20, 30)], "b": [], "c": list(range(30))}
    records_df = spark.createDataFrame(
        [(name, n, n, [str(n)]) for name in offsets for n in reversed(offsets[name])],
        ["file_id", "text_offset", "record_no", "fields"],
    )
    written_df = typed_tables.write_tables(
        tables_df, records_df, str(tmp_path), part_size=10
    )
    assert_rows_equal(
        written_df.select("location", "part_count", "row_count"),
        [("a", 3, 20), ("b", 3, 0), ("c", 3, 30)],
    )
    assert {
        name: pq.read_table(tmp_path / name)["n"].to_pylist() for name in offsets
    } == offsets


def test_distinct_counts_are_exact_across_batches(spark, tmp_path):
    numbers = ["1", "1.0", "-0.0", "0", ""]
    records = [
        f"{numbers[n // 4000]},{text}"
        for n, text in enumerate(make_long_texts(0, 10_000) * 2)
    ]
    lines = [
        (n, "T.csv", text)
        for n, text in enumerate(["x,note", *records, "too,many,fields"])
    ]
    mirror = Mirror(spark, str(tmp_path))
    assert_rows_equal(
        load_lines(mirror, spark.createDataFrame(lines, SCHEMAS["csv_lines"])),
        [
            ("T.csv", 1, "x", "double", 20_000, 4000, 2, 1),
            ("T.csv", 2, "note", "string", 20_000, 0, 10_000, 1),
        ],
    )

    [path] = Path(mirror.root, "tables").rglob("part-*.parquet")
    column_stats = typed_tables._read_column_stats({"path": str(path)}, distinct=True)
    assert (
        max(sum(map(len, row.get("distinct_values", []))) for row in column_stats)
        < 8 * MB
    )
