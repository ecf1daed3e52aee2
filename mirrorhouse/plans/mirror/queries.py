"""Queries that load ``export_files`` or ``csv_lines`` into a new mirror."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.plans.extracts.landing import copy_archives
from mirrorhouse.plans.mirror import cleanup, combine
from mirrorhouse.plans.mirror.refresh import (
    build,
    draft_refresh,
    refresh,
    report_row_counts,
)
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.mirror.weekly import download_and_refresh
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.archives import list_site_archives
from mirrorhouse.sources.tables import CURRENT, PREVIOUS, read_archives, read_table
from mirrorhouse.workspace import stage


def create_empty_mirror(spark: SparkSession) -> Mirror:
    """Create an empty mirror in a new run folder."""
    return Mirror(spark, Run.start(spark, "mirror").folder)


def build_previous_mirror(spark: SparkSession, data_dir: str) -> Mirror:
    """Create a mirror and load the previous export into it."""
    mirror = create_empty_mirror(spark)
    refresh(mirror, read_archives(spark, data_dir, PREVIOUS))
    return mirror


def build_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive in the current export into a typed table.

    Returns one row per archive, with a ``status`` of 'loaded', 'bad_name', 'unreadable' or
    'no_csv'. Loaded archives include the row count, column names and types of their stored files.
    """
    return build(create_empty_mirror(spark), read_archives(spark, data_dir, CURRENT))


def refresh_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mirror from the previous export to the current one and report row count changes.

    Returns one row per archive in either export, with the ``action`` taken by the second run (see
    the ``refresh`` module) and the table's row counts before and after.
    """
    return refresh(
        build_previous_mirror(spark, data_dir), read_archives(spark, data_dir, CURRENT)
    )


def refresh_mirror_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a refresh that wrote its tables but never published them, then recount the rows.

    Returns one row per table, with its source archive and MD5. The result matches that of an
    uninterrupted run.
    """
    current_archives = read_archives(spark, data_dir, CURRENT)
    interrupted_mirror = build_previous_mirror(spark, data_dir)
    draft_refresh(interrupted_mirror, current_archives)

    restarted_mirror = Mirror(spark, interrupted_mirror.root)
    refresh(restarted_mirror, current_archives)
    tables = restarted_mirror.verified_entries(recount=True).filter(
        "stored IS NOT NULL"
    )
    return tables.select(
        "site", "table_name", "file_name", "stored.md5", "stored.row_count"
    )


def mirror_row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the row count of every table after a refresh, one file per site.

    Tables ``reloaded`` by the last run were counted at write time; the others keep their saved
    count.
    """
    mirror = build_previous_mirror(spark, data_dir)
    refresh(mirror, read_archives(spark, data_dir, CURRENT))
    run = Run.start(spark, "row-counts")
    sites = read_table(spark, data_dir, "export_files")
    return report_row_counts(mirror, run.folder, run.stamp, sites)


def download_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download new extracts from the listings, overwrite last week's files and refresh the mirror.

    The export folders and the mirror are seeded with the previous export, and download links
    resolve to the current one. Returns one row per archive in the folders after the run, with its
    ``downloaded`` flag, ``record_count`` and refresh result.
    """
    mirror = create_empty_mirror(spark)
    run = Run.start(spark, "weekly")
    exports_dir = f"{run.folder}/exports"
    copy_archives(read_archives(spark, data_dir, PREVIOUS), exports_dir)
    refresh(mirror, list_site_archives(spark, exports_dir))
    responses = read_table(spark, data_dir, "api_responses")
    remote_archives = read_archives(spark, data_dir, CURRENT)
    return download_and_refresh(
        responses, remote_archives, exports_dir, mirror, f"{run.folder}/reports"
    )


def clean_up_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up a mirror that was refreshed twice, with an interrupted run in between.

    Returns one row per load from the two completed refreshes, with a ``state`` of 'current',
    'replaced' or 'dropped'. ``rows_retained`` is the stored row count after a cleanup with 7-day
    retention. ``rows_left`` is the count after one with zero retention, which keeps only the
    current loads.
    """
    mirror = build_previous_mirror(spark, data_dir)
    current_archives = read_archives(spark, data_dir, CURRENT)
    draft_refresh(mirror, current_archives)
    refresh(mirror, current_archives)
    loads = cleanup.get_load_history(mirror).drop("unused_since")
    for count_column, retention in {
        "rows_retained": timedelta(days=7),
        "rows_left": timedelta(),
    }.items():
        cleanup.clean_up(mirror, retention)
        loads = stage(cleanup.with_stored_row_counts(mirror, loads, count_column))
    return loads.drop("location")


def union_sites_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each data set's tables across sites by column name, allowing different schemas.

    Returns one row per combined table and column, with the number of sites that have the column,
    the type inferred from all their values, and the stored row and null counts.
    """
    return combine.combine_sites(
        create_empty_mirror(spark), read_archives(spark, data_dir, CURRENT)
    )


def load_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load very large uncompressed CSV files into typed tables and profile their columns.

    Returns one row per file and column, with counts of stored rows, nulls and distinct typed
    values, and the number of malformed records dropped from the file.
    """
    return combine.load_lines(
        create_empty_mirror(spark), read_table(spark, data_dir, "csv_lines")
    )
