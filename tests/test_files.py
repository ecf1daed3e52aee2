"""Tests for job output files. All archives and listings are synthetic."""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from mirrorhouse.cli import main
from mirrorhouse.plans.exports.unpack import unpack_flat
from mirrorhouse.plans.extracts.landing import LandingJob
from mirrorhouse.plans.extracts.listings import select_extracts, find_unusable_listings
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.reconcile.folders import reconcile_folders
from mirrorhouse.sources.tables import SCHEMAS
from tests.support.builders import (
    make_archives_df,
    make_csv_zip,
    write_files,
    read_export,
    make_zip,
)
from tests.support.compare import assert_rows_equal


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def column(*values: str) -> bytes:
    return make_csv_zip("\n".join(["v", *values]))


def test_reconcile_folders_writes_summary_and_diffs(spark, tmp_path):
    archive_pairs = {
        "basic": (column("a", "b"), column("A")),
        "blank": (column("a", "NULL"), column("a")),
        "broken": (b"not a zip", column("a")),
        "edited": (column("a", "b"), column("a", "c")),
        "lacking": (make_csv_zip("v,w\n1,2"), column()),
        "left only": (column("a"), None),
        "no csv": (column("a"), make_zip(("notes.txt", ""))),
        "ordered": (column("1", "2", "10"), column("1.0")),
        "repeated": (column("a", "b", "b"), column("a")),
        "right only": (None, column("a")),
        "source": (
            make_csv_zip("source,x,x\nweb,1,2\napp,1,2"),
            make_csv_zip("x,source,x\n1,web,2"),
        ),
    }
    left_dir, right_dir = (
        write_files(
            tmp_path / str(side),
            {
                f"{name}.zip": pair[side]
                for name, pair in archive_pairs.items()
                if pair[side]
            },
        )
        for side in (0, 1)
    )
    result = reconcile_folders(
        spark, left_dir, right_dir, str(tmp_path / "out"), stamp="S"
    )

    exports = {
        path.name: read_export(path)
        for path in (tmp_path / "out" / "default").iterdir()
    }
    assert [",".join(row) for row in exports.pop("summary-differences-S.csv")] == [
        "File,Rows_EDW,Rows_DHUB,Difference,Diff_File",
        "basic.zip,2,1,1,True",
        "blank.zip,2,1,1,True",
        "broken.zip,,1,,False",
        "edited.zip,2,2,0,False",
        "lacking.zip,1,0,1,False",
        "left only.zip,1,,,False",
        "no csv.zip,1,,,False",
        "ordered.zip,3,1,2,True",
        "repeated.zip,3,1,2,False",
        "source.zip,2,1,1,True",
    ]
    assert {
        name: [" ".join(row) for row in rows] for name, rows in exports.items()
    } == {
        "basic-diffS.csv": ["v source", "b from_EDW"],
        "blank-diffS.csv": ["v source", " from_EDW"],
        "ordered-diffS.csv": [
            "v source",
            "1 from_EDW",
            "1.0 from_DHUB",
            "10 from_EDW",
            "2 from_EDW",
        ],
        "source-diffS.csv": ["source x x diff_source", "app 1 2 from_EDW"],
    }
    failed_df = result.summary.filter("failed").select("file_name", "obstacle")
    assert_rows_equal(
        failed_df,
        [("broken.zip", "edw_unreadable"), ("lacking.zip", "dhub_lacks_columns")],
    )
    assert_rows_equal(result.extraction_totals(), [("default", 19, 0)])
    assert not (tmp_path / "out" / "extracted").exists()


def test_extraction_preserves_nested_paths_and_blocks_path_traversal(spark, tmp_path):
    traversal_zip = make_zip(("../" * 5 + "escaped.csv", "v\n"))
    nested_zip = make_zip(("in/ner.CSV", "\ufeffv\r\n"))
    left_dir = write_files(
        tmp_path / "l", {"a.zip": nested_zip, "b.zip": traversal_zip}
    )
    right_dir = write_files(tmp_path / "r", {"a.zip": column("1"), "c.zip": column()})
    result = reconcile_folders(
        spark, left_dir, right_dir, str(tmp_path / "out"), extract=True
    )
    assert read_files_recursively(tmp_path / "out" / "extracted" / "default") == {
        "edw/a.zip/in/ner.CSV": "\ufeffv\r\n".encode(),
        "dhub/a.zip/data.csv": b"v\n1",
    }
    assert not list(tmp_path.rglob("escaped.csv"))
    assert_rows_equal(result.extraction_totals(), [("default", 3, 2)])


def test_unpacking_flattens_and_overwrites(spark, tmp_path):
    archives = {
        "a.zip": make_zip(("x.csv", "first"), ("../../../up.csv", "up")),
        "b.zip": make_zip(
            ("p/x.csv", "second"), ("q/x.csv", "third"), ("y.CSV", "other case")
        ),
    }
    write_files(tmp_path / "s" / "export", {"x.csv": b"older", "mine.txt": b"kept"})
    for _ in range(2):
        unpack_flat(make_archives_df(spark, archives), str(tmp_path))
        assert read_files_recursively(tmp_path) == {
            "s/export/x.csv": b"third",
            "s/export/up.csv": b"up",
            "s/export/mine.txt": b"kept",
        }


def make_responses_df(spark, dataset_names: list[str]):
    bodies = {
        "list": [
            {"Name": name, "ExtractsLink": str(n)}
            for n, name in enumerate(dataset_names)
        ]
    }
    bodies |= {
        str(n): [{"BdsType": "Full", "DownloadLink": f"{n}.zip"}]
        for n in range(len(dataset_names))
    }
    fetched_at = datetime(2025, 1, 1)
    rows = [
        (
            link,
            "s",
            "datasets" if link == "list" else "extracts",
            fetched_at,
            json.dumps(body),
        )
        for link, body in bodies.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def make_downloadable_files_df(spark, count: int):
    files_df = make_archives_df(
        spark, {f"{n}.zip": str(n).encode() for n in range(count)}
    )
    return files_df.withColumn("download_link", F.col("file_name"))


def test_landing_resumes_without_rewriting_files(spark, tmp_path):
    dataset_names = [f"Set {n}" for n in range(9)] + ["Twin", "twin", "../up", "Gone"]
    inputs = select_extracts(
        make_responses_df(spark, dataset_names)
    ), make_downloadable_files_df(spark, 12)

    def get_mtimes() -> dict[str, int]:
        return {
            path.name: path.stat().st_mtime_ns for path in (tmp_path / "s").iterdir()
        }

    interrupted_job = LandingJob(*inputs, str(tmp_path))
    next(interrupted_job.waves(2))
    partial_mtimes = get_mtimes()
    assert (
        0
        < len(partial_mtimes)
        == interrupted_job.status().filter("status = 'landed'").count()
        < 12
    )

    status_df = LandingJob(*inputs, str(tmp_path)).finish()
    assert_rows_equal(
        status_df.groupBy("status").count(), [("landed", 12), ("unavailable", 1)]
    )
    assert partial_mtimes.items() <= get_mtimes().items() and len(get_mtimes()) == 12
    assert (tmp_path / "s" / "Set 3.zip").read_bytes() == b"3"

    final_mtimes = get_mtimes()
    for marker in (tmp_path / ".ledger" / "published").iterdir():
        marker.unlink()
    assert (
        LandingJob(*inputs, str(tmp_path)).finish().filter("status = 'landed'").count()
        == 12
    )
    assert get_mtimes() == final_mtimes


def test_unusable_listings_are_reported(spark):
    bodies = {"a": None, "b": "<html>", "c": "{}", "d": "[{}]"}
    rows = [
        (link, "s", "datasets", datetime(2025, 1, 1), body)
        for link, body in bodies.items()
    ]
    unusable_df = find_unusable_listings(
        spark.createDataFrame(rows, SCHEMAS["api_responses"])
    )
    assert_rows_equal(
        unusable_df, [("a", "s", "invalid"), ("b", "s", "invalid"), ("c", "s", "empty")]
    )


def test_cli_end_to_end_from_folder_to_report(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", {"Users.zip": make_csv_zip("Id;Name\n1;Ann\n2;Bo, Jr\n")}
    )
    corrupt_dir = write_files(tmp_path / "broken", {"Users.zip": b""})
    mirror_dir = str(tmp_path / "mirror")
    output_dir = str(tmp_path / "out")
    sql_path = tmp_path / "names.sql"
    sql_path.write_text("SELECT name FROM users WHERE id = 2")

    assert main(["build", input_dir, mirror_dir, "--detect-dialect"], spark) == 0
    assert (
        main(["refresh", corrupt_dir, mirror_dir, "--row-counts", output_dir], spark)
        == 1
    )
    assert main(["count", input_dir, output_dir], spark) == 0
    [counts_path] = Path(output_dir).glob("record_counts_*")
    assert read_export(counts_path)[1] == ["default", "export", "Users.zip", "1", "2"]
    assert main(["expired", mirror_dir, output_dir, "--days", "0"], spark) == 0
    assert main(["unpack", input_dir, output_dir], spark) == 0
    assert main(["reconcile", input_dir, corrupt_dir, output_dir], spark) == 1
    capsys.readouterr()
    assert (
        main(
            ["query", mirror_dir, output_dir, "--sql", str(sql_path), "--single-file"],
            spark,
        )
        == 0
    )
    assert read_export(capsys.readouterr().out.strip()) == [["name"], ["Bo, Jr"]]


def test_cli_selects_and_lands_extracts(spark, tmp_path):
    responses_path = str(tmp_path / "responses")
    files_path = str(tmp_path / "files")
    make_responses_df(spark, ["Users", *map(str, range(300))]).write.parquet(
        responses_path
    )
    make_downloadable_files_df(spark, 2).write.parquet(files_path)
    assert main(["select", responses_path, str(tmp_path), "--single-file"], spark) == 0
    assert len(read_export(next(tmp_path.glob("selection_*")))) == 302
    assert (
        main(
            [
                "land",
                responses_path,
                files_path,
                str(tmp_path / "out"),
                "--dataset",
                "Users",
            ],
            spark,
        )
        == 0
    )
    assert read_files_recursively(tmp_path / "out" / "s") == {"Users.zip": b"0"}


def test_cli_loads_unpacked_csv(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"Access Log.csv": b'n,note\r\n1,"two\r\nlines"\r\n2\r\n'}
    )
    assert main(["load-csv", input_dir, str(tmp_path / "mirror")], spark) == 1
    assert_rows_equal(
        Mirror(spark, str(tmp_path / "mirror")).table("access_log"),
        [(1, "two\r\nlines")],
    )


def test_cli_runs_builtin_query(spark, tmp_path):
    make_responses_df(spark, ["Users", "Other"]).write.parquet(
        str(tmp_path / "api_responses.parquet")
    )
    output_dir = tmp_path / "out"
    assert (
        main(
            ["run", "select_latest_full_extracts", str(tmp_path), str(output_dir)],
            spark,
        )
        == 0
    )
    result_df = spark.read.parquet(
        str(next(output_dir.glob("select_latest_full_extracts-*")))
    )
    assert_rows_equal(result_df.select("dataset_name"), [("Users",), ("Other",)])
    assert len(list(output_dir.glob("selection-*/unusable_listings_*.csv"))) == 1


def test_landing_overwrites_previous_extracts(spark, tmp_path):
    dataset_names = ["Users", "users", "Twin", "Twin", "long " * 30, "é" * 200]
    for week in ("first", "second"):
        link = F.concat("download_link", F.lit(week))
        selection_df = select_extracts(
            make_responses_df(spark, dataset_names)
        ).withColumn("download_link", link)
        download_columns = {"download_link": link, "content": F.lit(week.encode())}
        status_df = LandingJob(
            selection_df,
            make_downloadable_files_df(spark, 6).withColumns(download_columns),
            str(tmp_path),
        ).finish()
    saved_names = [row.saved_as for row in status_df.collect()]
    assert read_files_recursively(tmp_path / "s") == dict.fromkeys(
        saved_names, b"second"
    )
    assert len(set(saved_names)) == 6 and f"{dataset_names[4]}.zip" in saved_names


def test_truncated_file_name_is_reported(spark, tmp_path):
    name = "x" * 300 + ".csv"
    [row] = unpack_flat(
        make_archives_df(spark, {"a.zip": make_zip((name, "v"))}), str(tmp_path)
    ).collect()
    assert row.csv_name == name and read_files_recursively(tmp_path) == {
        f"s/export/{row.saved_as}": b"v"
    }
