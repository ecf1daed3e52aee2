"""Tests for streaming job crash recovery and out-of-order input. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.sinks.versions import VersionedTable
from mirrorhouse.sources.tables import SCHEMAS
from mirrorhouse.streaming import downloads, tables
from mirrorhouse.streaming.inbox import Inbox
from tests.support.builders import make_csv_zip
from tests.support.compare import assert_rows_equal


def append_to_inbox(inbox: Inbox, *rows) -> None:
    df = inbox.spark.createDataFrame(list(rows), inbox.schema)
    df.coalesce(1).write.mode("append").parquet(inbox.folder)


def make_post_row(post_id: int, day: int):
    return post_id, 1, 1, "t", None, 7, datetime(2024, 1, day), False, None, ""


@pytest.mark.parametrize("after_publishing", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_publishing
):
    inbox = Inbox(spark, str(tmp_path / "in"), SCHEMAS["discussion_posts"])
    original_publish = VersionedTable.publish

    def failing_publish(table, version):
        if after_publishing:
            original_publish(table, version)
        raise OSError("a made-up outage")

    append_to_inbox(inbox, make_post_row(1, 20), make_post_row(2, 20))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "publish", failing_publish)
        tables.daily_posts(inbox.stream(), str(tmp_path)).catch_up()

    append_to_inbox(
        inbox, make_post_row(2, 20), make_post_row(3, 20), make_post_row(4, 1)
    )
    restarted_job = tables.daily_posts(inbox.stream(), str(tmp_path))
    restarted_job.catch_up()
    expected = [(1, date(2024, 1, 20), 3, 0, 1), (1, date(2024, 1, 1), 1, 0, 1)]
    assert_rows_equal(restarted_job.result(), expected)


def test_matching_row_permanently_resolves_difference(spark, tmp_path):
    left, right = (
        Inbox(spark, str(tmp_path / side), "v string") for side in ("left", "right")
    )
    job = tables.open_differences(
        left.stream(), right.stream(), ["v"], ["v"], str(tmp_path)
    )
    batches = [
        (left, "<p>A</p>", [("a", "from_EDW")]),
        (right, "a", []),
        (left, "a", []),
    ]
    for inbox, text, expected in batches:
        append_to_inbox(inbox, (text,))
        job.catch_up()
        assert_rows_equal(job.result(), expected)


def test_submissions_without_an_id_are_quarantined(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "in"), SCHEMAS["assignment_submissions"])
    non_key_values = (1.0, True, None, None, None)
    append_to_inbox(inbox, (1, 1, 1, *non_key_values), (1, None, 1, *non_key_values))
    job = tables.latest_submissions(inbox.stream(), str(tmp_path))
    job.catch_up()
    assert job.result().count() == 1
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [(1, None, 1, *non_key_values)],
    )


def test_only_newer_readable_archive_replaces_table(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "in"), SCHEMAS["export_files"])
    mirror = Mirror(spark, str(tmp_path / "mirror"))
    job = downloads.create_archive_load_job(
        inbox.stream(), mirror, ["old", "new"], str(tmp_path)
    )
    batches = [
        ("old", 5, make_csv_zip("v\nfirst"), "first"),
        ("new", 4, make_csv_zip("v\nolder"), "first"),
        ("new", 9, b"cut", "first"),
        ("new", 5, make_csv_zip("v\ntied"), "tied"),
    ]
    for folder, day, content, expected in batches:
        append_to_inbox(
            inbox, ("s", folder, "T.zip", datetime(2025, 1, day), None, content)
        )
        job.catch_up()
        assert_rows_equal(mirror.table("T.zip", "s"), [(expected,)])
