"""Tests for a mirror across multiple runs, using folders on disk. All archives are synthetic."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mirrorhouse.plans.mirror import refresh as refresh_module
from mirrorhouse.plans.mirror import store
from mirrorhouse.plans.mirror.cleanup import clean_up, find_expired_folders
from mirrorhouse.plans.mirror.combine import ALL_SITES, combine_sites, load_lines
from mirrorhouse.plans.mirror.refresh import (
    build,
    draft_refresh,
    refresh,
    refresh_from_folder,
    report_row_counts,
)
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.reports.named import export_mirror_queries
from mirrorhouse.plans.reports.sites import (
    build_site_assignments_report,
    build_site_posts_report,
    read_across_sites,
)
from mirrorhouse.sources.tables import SCHEMAS
from tests.support import values
from tests.support.builders import (
    make_archives_df,
    make_csv_text,
    make_csv_zip,
    write_files,
    read_export,
    make_zip,
)
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import TEXTS, TIMESTAMPS


def numbers(row_count: int, header: str = "n") -> bytes:
    padding = ",x" * header.count(",")
    return make_csv_zip(
        header + "\n" + "".join(f"{n}{padding}\n" for n in range(row_count))
    )


@pytest.fixture
def mirror(spark, tmp_path) -> Mirror:
    return Mirror(spark, str(tmp_path / "mirror"))


def list_table_files(mirror: Mirror) -> set[Path]:
    return set(Path(mirror.root, "tables").rglob("part-*.parquet"))


def test_refresh_syncs_mirror_with_source_folder(spark, mirror, tmp_path):
    input_dir = Path(
        write_files(tmp_path / "in", {"A.zip": numbers(3), "B.zip": numbers(2)})
    )

    def refresh_and_assert(*expected):
        changes_df = refresh_from_folder(spark, str(input_dir), mirror.root)
        assert_rows_equal(
            changes_df.select("table_name", "action", "new_rows", "row_change"),
            expected,
        )

    refresh_and_assert(("a", "new", 3, 3), ("b", "new", 2, 2))

    initial_files = list_table_files(mirror)
    (input_dir / "A.zip").touch()
    refresh_and_assert(("a", "skipped", 3, None), ("b", "skipped", 2, None))
    assert list_table_files(mirror) == initial_files

    (input_dir / "A.zip").write_bytes(numbers(5, "n,extra"))
    next(path for path in initial_files if path.parent.parent.name == "b").unlink()
    refresh_and_assert(("a", "changed", 5, 2), ("b", "table_missing", 2, 0))
    assert Mirror(spark.newSession(), mirror.root).table("a").columns == ["n", "extra"]

    (input_dir / "B.zip").unlink()
    (input_dir / "A.zip").write_bytes(make_zip(("notes.txt", "")))
    refresh_and_assert(("a", "no_csv", 5, None), ("b", "removed", None, None))
    refresh_and_assert(("a", "no_csv", 5, None))
    assert mirror.table_names() == ["a"]
    states_df = find_expired_folders(mirror, timedelta()).select("state")
    assert_rows_equal(states_df, [("replaced",), ("replaced",), ("dropped",)])

    report_row_counts(mirror, str(tmp_path / "counts"), "20250101_000000")
    report_path = tmp_path / "counts" / "default" / "row_counts_20250101_000000.csv"
    assert report_path.read_text() == "Table,Row_Count\na,5\n"


def test_changed_archive_is_loaded_after_name_collision_is_resolved(spark, mirror):
    refresh(mirror, make_archives_df(spark, {"A.zip": numbers(1)}))
    refresh(
        mirror, make_archives_df(spark, {"A.zip": numbers(2), "a-.zip": numbers(9)})
    )
    assert mirror.table("a", "s").count() == 1
    refresh(mirror, make_archives_df(spark, {"A.zip": numbers(2)}))
    assert mirror.table("a", "s").count() == 2


def test_uncommitted_refresh_leaves_tables_unchanged(spark, mirror):
    refresh(mirror, make_archives_df(spark, {"A.zip": numbers(1), "B.zip": numbers(1)}))
    draft_refresh(
        mirror, make_archives_df(spark, {"A.zip": numbers(4), "C.zip": numbers(4)})
    )
    counts = {name: mirror.table(name, "s").count() for name in mirror.table_names("s")}
    assert counts == {"a": 1, "b": 1}


def test_unrelated_tables_and_sites_are_preserved(spark, mirror, tmp_path):
    mirror.replace_table(spark.range(7), "notes", "s")
    mirror.replace_table(spark.range(7), "b", "s")
    build(mirror, make_archives_df(spark, {"A.zip": numbers(1), "C.zip": numbers(1)}))
    build(mirror, make_archives_df(spark, {"B.zip": numbers(2), "c.zip": numbers(3)}))
    refresh_from_folder(spark, {"other": write_files(tmp_path / "in", {})}, mirror.root)
    counts_df = mirror.tables().select("table_name", "row_count")
    assert_rows_equal(counts_df, [("notes", 7), ("a", 1), ("b", 2), ("c", 3)])
    refresh(mirror, make_archives_df(spark, {}))
    assert mirror.table_names("s") == ["notes"]


def test_load_preserves_values_across_multiple_part_files(spark, tmp_path):
    rng = Random(1)
    samples_by_type = {
        "boolean": ["True", "FALSE"],
        "bigint": ["0", "-0", str(2**63 - 1), str(-(2**63))],
        "double": ["1", "0.1", "2.5E-2", "1e999"],
        "date": ["2024-02-29", "1500-01-01"],
        "timestamp": TIMESTAMPS,
        "string": [*TEXTS, "long " * 2000],
    }
    rows = [
        [rng.choice(["", *samples]) for samples in samples_by_type.values()]
        for _ in range(8000)
    ]
    mirror = Mirror(spark, str(tmp_path), part_size=700_000)
    build(
        mirror,
        make_archives_df(
            spark,
            {"T.zip": make_csv_zip(make_csv_text([list(samples_by_type), *rows]))},
        ),
    )
    assert len(list_table_files(mirror)) > 3
    assert_rows_equal(
        mirror.table("t", "s"),
        [list(map(values.typed, row, samples_by_type)) for row in rows],
    )

    list_table_files(mirror).pop().unlink()
    assert mirror.verified_entries().first().stored is None


def make_two_site_archives_df(spark, first_csv: str, second_csv: str):
    second_site_df = make_archives_df(
        spark, {"T.zip": make_csv_zip(second_csv)}
    ).replace("s", "z", "site")
    return make_archives_df(spark, {"T.zip": make_csv_zip(first_csv)}).union(
        second_site_df
    )


def test_combined_tables_record_source_site_per_row(spark, mirror):
    combine_sites(
        mirror, make_two_site_archives_df(spark, "A,B\n1,x\n", "c,a\ntrue,2.5\n")
    )
    combined_df = mirror.table("t", ALL_SITES).select("a", "b", "c", "export_site")
    assert_rows_equal(combined_df, [(1.0, "x", None, "s"), (2.5, None, True, "z")])


def test_sites_with_incompatible_schemas_are_reported(spark, mirror):
    build(mirror, make_two_site_archives_df(spark, "A,B\n1,\n", "a\nx\n"))
    [table_df], schema_errors_df = read_across_sites(
        mirror, {"t": {"a": "double", "b": "timestamp"}}
    )
    assert_rows_equal(table_df, [("s", 1.0, None)])
    assert_rows_equal(
        schema_errors_df, [("z", "t", "a is string, not double; no column b")]
    )


def test_new_session_reads_tables_as_views(spark, mirror):
    build(
        mirror,
        make_archives_df(
            spark, {"Order.zip": numbers(2), "2024 Grades.zip": numbers(3)}
        ),
    )
    new_session = spark.newSession()
    Mirror(new_session, mirror.root).create_views("s")
    assert (
        new_session.sql("SELECT * FROM `order` JOIN `2024_grades` USING (N)").count()
        == 2
    )


def test_named_queries_fail_fast_and_keep_earlier_exports(spark, mirror, tmp_path):
    build(
        mirror,
        make_archives_df(
            spark, {"2024 Log.zip": make_csv_zip("At\n2024-03-10T02:30:05Z\n")}
        ),
    )
    queries = {
        "first": """SELECT strftime('%m/%d/%Y at %H:%M', "AT"::TIMESTAMP) AS t FROM "2024_log" """,
        "second": "SELECT nothing FROM `2024_log`",
        "third": "SELECT 1",
    }
    with pytest.raises(AnalysisException):
        export_mirror_queries(
            mirror, queries, str(tmp_path / "out"), "s", "1", single_file=True
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["first_1.csv"]
    assert read_export(tmp_path / "out" / "first_1.csv") == [
        ["t"],
        ["03/10/2024 at 02:30"],
    ]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_truncated_part_file_triggers_reload(spark, mirror):
    archives_df = make_archives_df(spark, {"A.zip": numbers(3)})
    refresh(mirror, archives_df)
    list_table_files(mirror).pop().write_bytes(b"")
    assert_rows_equal(
        refresh(mirror, archives_df).select("action", "new_rows"),
        [("table_missing", 3)],
    )


def test_row_count_file_is_written_for_site_without_tables(spark, mirror, tmp_path):
    refresh(mirror, make_archives_df(spark, {"A.zip": b"cut"}))
    extra_sites_df = spark.sql("SELECT 'bare' AS site")
    assert report_row_counts(
        mirror, str(tmp_path / "out"), "1", extra_sites_df
    ).isEmpty()
    reports_by_site = {
        path.parent.name: path.read_text() for path in tmp_path.glob("out/*/*")
    }
    assert reports_by_site == dict.fromkeys(["s", "bare"], "Table,Row_Count\n")


def test_csv_files_with_colliding_names_load_into_distinct_tables(spark, mirror):
    def load_csv_files(*file_names):
        lines = [
            (2 * file_index + line_index, name, text)
            for file_index, name in enumerate(file_names)
            for line_index, text in enumerate(["v", name])
        ]
        load_lines(mirror, spark.createDataFrame(lines, SCHEMAS["csv_lines"]), "s")

    load_csv_files("A B.csv", "a-b.csv", "é.csv", "c.csv")
    table_names = mirror.table_names("s")
    load_csv_files("a-b.csv")
    refresh(mirror, make_archives_df(spark, {}))
    assert (
        mirror.table_names("s") == table_names
        and len(set(table_names)) == 4
        and "c" in table_names
    )
    mirror.create_views("s")
    loaded_values = {spark.table(name).first().v for name in table_names}
    assert loaded_values == {"A B.csv", "a-b.csv", "é.csv", "c.csv"}


def test_refresh_skips_dialect_detection_for_unchanged_archives(
    spark, mirror, monkeypatch
):
    detection_calls = []

    def spy_with_dialects(archives_df):
        detection_calls.append([row.file_name for row in archives_df.collect()])
        return archives_df

    refresh(mirror, make_archives_df(spark, {"A.zip": numbers(1)}))
    monkeypatch.setattr(refresh_module, "with_dialects", spy_with_dialects)
    for _ in range(2):
        archives_df = make_archives_df(
            spark, {"A.zip": numbers(1), "B.zip": numbers(1)}
        )
        refresh(mirror, archives_df, detect_dialect=True)
    assert detection_calls == [["B.zip"]]


def test_reports_across_many_sites_preserve_raw_text_without_collect(
    spark, mirror, monkeypatch
):
    csv_by_dataset = {
        "Organizational Units": "OrgUnitId,Code,Name\n1,101.10,TRUE\n2,20240101,\n3,12E3,false",
        "Assignment Summary": (
            "OrgUnitId,DropboxId,Name,PossibleScore\n1,1,2,5\n2,1,2.5,5\n3,1,-0,5"
        ),
        "Assignment Submissions": (
            "OrgUnitId,DropboxId,SubmitterId,Score,FeedbackIsRead,FeedbackReadDate,"
            "LastSubmissionDate,CompletionDate\n1,1,7,1,,,2024-01-02,\n2,1,7,1,,,,\n3,1,7,1,,,,"
        ),
        "Discussion Topics": "OrgUnitId,TopicId,Name\n3,1,2024-01-02T03:04:05+01:00",
        "Discussion Posts": (
            "OrgUnitId,TopicId,PostId,UserId,Thread,DatePosted,IsReply,Score\n3,1,1,7,1.0,,,"
        ),
    }
    archives_df = make_archives_df(
        spark,
        {f"{name}.zip": make_csv_zip(text) for name, text in csv_by_dataset.items()},
    )
    sites = [str(number) for number in range(200)]
    build(mirror, archives_df.withColumn("site", F.explode(F.lit(sites))))
    with monkeypatch.context() as patch:
        patch.setattr(type(archives_df), "collect", None)
        assignments_df = build_site_assignments_report(mirror).rows
        posts_df = build_site_posts_report(mirror).rows

    raw_names = [
        ("101.10", "TRUE", "2"),
        ("20240101", None, "2.5"),
        ("12E3", "false", "-0"),
    ]
    assert_rows_equal(
        assignments_df.select("site", "coursecode", "coursename", "assignname"),
        [(site, *names) for site in sites for names in raw_names],
    )
    assert_rows_equal(
        posts_df.select("site", "coursecode", "topicname", "thread"),
        [(site, "12E3", "2024-01-02T03:04:05+01:00", "1.0") for site in sites],
    )


def test_clean_up_deletes_only_expired_folders_from_current_run(
    spark, mirror, monkeypatch
):
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr(store, "RUN_ID", "0" * 16)
        refresh(mirror, make_archives_df(spark, {"A.zip": numbers(1)}))
    refresh(mirror, make_archives_df(spark, {"A.zip": numbers(2), "B.zip": numbers(2)}))
    latest_archives_df = make_archives_df(spark, {"A.zip": numbers(3)})
    draft_refresh(mirror, latest_archives_df)
    refresh(mirror, latest_archives_df)
    mirror.replace_table(spark.range(0, 4, 1, 1), "notes", "s")
    unmanaged_dir = Path(
        write_files(Path(mirror.root, "tables/site=s/a/mine"), {"notes.txt": b""})
    )

    assert (
        clean_up(mirror, timedelta(hours=1)).isEmpty()
        and len(list_table_files(mirror)) == 6
    )
    assert_rows_equal(
        clean_up(mirror, timedelta()).select("state", "deleted"),
        [
            ("replaced", False),
            ("replaced", True),
            ("dropped", True),
            ("abandoned", True),
        ],
    )
    assert clean_up(mirror, timedelta()).filter("deleted").isEmpty()
    assert len(list_table_files(mirror)) == 3 and unmanaged_dir.exists()
    assert [mirror.table(name, "s").count() for name in ("a", "notes")] == [3, 4]
    assert_rows_equal(
        refresh(mirror, latest_archives_df).select("action"), [("skipped",)]
    )
