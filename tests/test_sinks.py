"""Tests for CSV export round trips and stored table crash safety. All data is synthetic."""

from datetime import datetime
from random import Random

import pytest

from mirrorhouse import storage
from mirrorhouse.sinks.csv import export_csv, write_many_csvs
from mirrorhouse.sinks.typed_tables import deduplicate_column_names
from mirrorhouse.sinks.versions import KeyedTable, VersionedTable
from tests.support.builders import read_export
from tests.support.compare import assert_rows_equal, get_executed_plan


@pytest.mark.parametrize("single_file", [False, True])
def test_export_round_trips_edge_case_values(spark, tmp_path, single_file):
    rng = Random(1)
    tokens = [*"\",\n\r\\ a#\t'\0é\ufeff ", "\r\n", "NULL"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)),
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1e7, float("nan"), float("-inf")]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    ]
    value_pools = [texts, numbers, timestamps, texts]
    rows = [(None,) * 4, *(tuple(map(rng.choice, value_pools)) for _ in range(5000))]
    df = spark.createDataFrame(rows, "a string, x double, at timestamp_ntz, b string")
    export = export_csv(df, str(tmp_path / "new"), "t", "20250101_000000", single_file)
    assert (tmp_path / "new" / "t_20250101_000000.csv").is_file() == single_file
    assert_rows_equal(export.read(), rows)


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "kind, values",
    [
        ("double", [None, 1.5, None, None]),
        ("string", [None, "", " ", "\n", r"\N", r"\\N", '""', None]),
    ],
)
def test_single_column_export_preserves_null_rows(
    spark, tmp_path, single_file, kind, values
):
    rows = [(value,) for value in values]
    export = export_csv(
        spark.createDataFrame(rows, f"v {kind}"), str(tmp_path), "t", "1", single_file
    )
    assert [len(record) for record in read_export(export.path)] == [1] * (len(rows) + 1)
    assert_rows_equal(export.read(), rows)


def test_empty_export_has_header_and_is_not_overwritten(spark, tmp_path):
    empty_df = spark.range(5).filter("id < 0")
    assert read_export(export_csv(empty_df, str(tmp_path), "t", "1").path) == [["id"]]
    with pytest.raises(FileExistsError):
        export_csv(empty_df, str(tmp_path), "t", "1", single_file=True)


def test_write_many_csvs_writes_ordered_parts(spark, tmp_path):
    tables = {
        "a.csv": [["n"], *([str(n)] for n in range(25))],
        "b.csv": [["x", "y,z"], ['"', "\n"]],
    }
    rows = [
        (str(tmp_path), name, header, position // 2, position, record)
        for name, (header, *records) in tables.items()
        for position, record in enumerate(records)
    ]
    columns = ["folder", "name", "header", "part_no", "position", "fields"]
    assert write_many_csvs(spark.createDataFrame(rows[::-1], columns)) == 14
    assert {name: read_export(tmp_path / name) for name in tables} == tables


def test_failed_write_preserves_original_and_leaves_no_temp_files(tmp_path):
    path = tmp_path / "file"
    path.write_bytes(b"old")
    with pytest.raises(KeyError), storage.write_file(str(path)) as target:
        target.write(b"half")
        raise KeyError
    assert [(entry.name, entry.read_bytes()) for entry in tmp_path.iterdir()] == [
        ("file", b"old")
    ]


def test_deduplicate_column_names_preserves_first_occurrences():
    assert deduplicate_column_names(["a", "A", "a_1", "", "a"]) == [
        "a",
        "A_2",
        "a_1",
        "column3",
        "a_3",
    ]


def test_draft_is_invisible_until_published(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    stale_draft = table.draft(spark.range(3), table.next_number())
    assert table.read().isEmpty()
    table.replace(spark.range(1))
    with pytest.raises(RuntimeError, match="already has"):
        table.publish(stale_draft)
    assert_rows_equal(table.read(), [(0,)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    rng, expected = Random(2), {}
    table = KeyedTable(spark, str(tmp_path), "k long, v long", ["k"], max_changes=2)
    for batch_id in range(6):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        changes_df = spark.createDataFrame(changes, "k long, v long, deleted boolean")
        assert table.apply(changes_df, batch_id)
        assert not table.apply(changes_df.selectExpr("k", "-v AS v"), batch_id)
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_rows_equal(
            table.read(), [entry for entry in expected.items() if entry[1] is not None]
        )


def test_keyed_table_lookup_filters_before_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), "k long, v long", ["k"])
    table.apply(spark.range(50_000).selectExpr("id AS k", "0L AS v"))
    table.apply(spark.range(9).selectExpr("id AS k", "1L AS v", "id = 8 AS deleted"))
    result_df = table.lookup(spark.range(7, 10).toDF("k"))
    assert_rows_equal(result_df, [(7, 1), (9, 0)])
    plan_below_join = get_executed_plan(result_df, capsys).partition(
        "BroadcastHashJoin"
    )[2]
    assert (
        "key_bucket" in plan_below_join
        and "Exchange hashpartitioning" not in plan_below_join
    )
