"""Queries that backfill a streaming job from full tables and return its persisted output.

Rows are replayed in several batches. The job stops after each and resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.tables import (
    CURRENT,
    POST_COLUMNS,
    POST_HTML_COLUMNS,
    PREVIOUS,
    SCHEMAS,
    read_table,
    read_tables,
)
from mirrorhouse.streaming import downloads, tables
from mirrorhouse.streaming.inbox import Inbox
from mirrorhouse.streaming.job import StreamingJob

NUM_MICRO_BATCHES = 3


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    make_job: Callable[..., StreamingJob],
) -> DataFrame:
    """Replay the tables in ``names`` through ``make_job(*streams, folder=...)``."""
    folder = Run.start(spark, "stream").folder
    inboxes = {
        name: Inbox(spark, f"{folder}/inbox/{name}", SCHEMAS[name]) for name in names
    }
    job = make_job(*(inbox.stream() for inbox in inboxes.values()), folder=folder)
    replays = [
        inbox.replay(read_table(spark, data_dir, name), NUM_MICRO_BATCHES)
        for name, inbox in inboxes.items()
    ]
    for _ in zip(*replays):
        job.catch_up()
    return job.result()


def stream_latest_full_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest full extract of each dataset from a stream of listings.

    The final result matches ``select_latest_full_extracts`` regardless of arrival order.
    """
    return _run_backfill(
        spark, data_dir, ["api_responses"], downloads.latest_full_extracts
    )


def stream_archive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming archives without overwriting a table with an older or corrupt version.

    Returns one row per table, with the folder and MD5 of the loaded version and a recomputed row
    count.
    """

    def make_job(files: DataFrame, folder: str) -> StreamingJob:
        mirror = Mirror(spark, f"{folder}/mirror")
        return downloads.create_archive_load_job(
            files, mirror, [PREVIOUS, CURRENT], folder
        )

    return _run_backfill(spark, data_dir, ["export_files"], make_job)


def stream_assignments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming submissions to the all-course assignments report exactly once.

    The final result matches ``assignments_report_all_courses``; restarts add no duplicates.
    """
    summary, units = read_tables(
        spark, data_dir, "assignment_summary", "organizational_units"
    )
    make_job = partial(tables.assignments_report, summary=summary, units=units)
    return _run_backfill(spark, data_dir, ["assignment_submissions"], make_job)


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each learner's latest submission per assignment, handling late and duplicate rows.

    Returns one row per course, assignment and learner. Rows with a null key column are quarantined.
    """
    return _run_backfill(
        spark, data_dir, ["assignment_submissions"], tables.latest_submissions
    )


def stream_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per course and day from a stream with late and duplicate rows.

    Counts are exact distinct counts of IDs. Posts are grouped by event date regardless of lateness.
    """
    return _run_backfill(spark, data_dir, ["discussion_posts"], tables.daily_posts)


def stream_diff_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the unmatched rows between two streamed exports.

    A normalized row is unmatched if seen exactly once. Any duplicate removes it permanently.
    """
    make_job = partial(
        tables.open_differences, columns=POST_COLUMNS, html_columns=POST_HTML_COLUMNS
    )
    return _run_backfill(spark, data_dir, ["edw_posts", "dhub_posts"], make_job)
