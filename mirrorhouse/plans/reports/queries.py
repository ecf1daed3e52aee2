"""Queries that export the standard reports or validate the steps they depend on."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.functions import markup
from mirrorhouse.plans.mirror.queries import create_empty_mirror, build_previous_mirror
from mirrorhouse.plans.mirror.refresh import build, refresh
from mirrorhouse.plans.reports import courses, named, sites
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.tables import CURRENT, read_archives, read_table, read_tables

# Course IDs that the reports include by default.
DEFAULT_COURSES = (1234567, 1234568, 1234569)

ASSIGNMENT_TABLES = tuple(sites.ASSIGNMENTS_REQUIRED_SCHEMAS)
POST_TABLES = tuple(sites.POSTS_REQUIRED_SCHEMAS)

_EXPORT_SUMMARY_SCHEMA = "query_name string, query_no bigint, export_name string, header string, row_count bigint"


def assignments_report(
    spark: SparkSession,
    data_dir: str,
    course_ids: Collection[int] | None = DEFAULT_COURSES,
) -> DataFrame:
    """Export submissions for the given courses with course, assignment, points and dates.

    Returns the rows read back from ``assignments_{stamp}.csv``. Submissions with no matching
    assignment or course are dropped, and duplicate join keys produce one row per match.
    """
    report = courses.assignments(
        *read_tables(spark, data_dir, *ASSIGNMENT_TABLES), course_ids
    )
    return Run.start(spark, "reports").export(report, "assignments").read()


def assignments_report_all_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the assignments report for the whole institution."""
    return assignments_report(spark, data_dir, course_ids=None)


def posts_report(
    spark: SparkSession,
    data_dir: str,
    course_ids: Collection[int] | None = DEFAULT_COURSES,
) -> DataFrame:
    """Export discussion posts for the given courses with course, topic and date.

    Returns the rows read back from ``posts_{stamp}.csv``. Posts with no matching topic or course
    are dropped, and duplicate join keys produce one row per match.
    """
    report = courses.posts(*read_tables(spark, data_dir, *POST_TABLES), course_ids)
    return Run.start(spark, "reports").export(report, "posts").read()


def posts_report_all_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts report for the whole institution, with each body as searchable text."""
    report = courses.posts(*read_tables(spark, data_dir, *POST_TABLES), with_text=True)
    return Run.start(spark, "reports").export(report, "posts").read()


def run_named_queries(
    spark: SparkSession, data_dir: str, queries: Mapping[str, str] | None = None
) -> DataFrame:
    """Export named SQL queries, by default the two reports, and count each export's records.

    Queries run in order and share a run timestamp. Raises on the first failed query; earlier
    exports are not rolled back.
    """
    run = Run.start(spark, "queries")
    table_names = {*ASSIGNMENT_TABLES, *POST_TABLES}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    if queries is None:
        queries = named.build_standard_queries(DEFAULT_COURSES)
    exports = named.export_queries(spark, queries, tables, run.folder, run.stamp)
    summaries = [
        export.read().agg(
            *map(F.lit, (name, query_no, export.name, ",".join(export.schema.names))),
            F.count("*"),
        )
        for query_no, (name, export) in enumerate(exports.items(), start=1)
    ]
    return reduce(
        DataFrame.union,
        summaries,
        spark.createDataFrame([], _EXPORT_SUMMARY_SCHEMA).limit(0),
    )


def archives_to_assignments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mirror from zipped exports and export the assignments report for every site.

    Sites that fail schema validation are skipped and listed in the
    ``assignments_skipped_sites`` export.
    """
    mirror = create_empty_mirror(spark)
    build(mirror, read_archives(spark, data_dir, CURRENT))
    return _export_site_report(
        spark, sites.build_site_assignments_report(mirror), "assignments"
    )


def refresh_then_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job: refresh the mirror, then export the posts report for every site.

    The report reads the refreshed tables, which retain last week's rows if the new archive was
    corrupt. Sites that fail schema validation are listed in the ``posts_skipped_sites`` export.
    """
    mirror = build_previous_mirror(spark, data_dir)
    refresh(mirror, read_archives(spark, data_dir, CURRENT))
    return _export_site_report(spark, sites.build_site_posts_report(mirror), "posts")


def _export_site_report(
    spark: SparkSession, report: sites.SiteReport, name: str
) -> DataFrame:
    run = Run.start(spark, "reports")
    run.export(report.problems, f"{name}_skipped_sites")
    return run.export(report.rows, name).read()


def report_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the two reports silently drop or duplicate, per course.

    Out of each course's ``fact_rows``, counts those with no matching assignment or topic, those
    with no matching unit and those that fan out. ``report_rows`` is the resulting row count.
    """

    def audit_report(
        report: str, table_names: Collection[str], dimension_key: str
    ) -> DataFrame:
        facts, dimension, units = read_tables(spark, data_dir, *table_names)
        audit_df = courses.audit_joins(facts, dimension, dimension_key, units)
        return audit_df.select(F.lit(report).alias("report"), "*")

    assignments_audit = audit_report("assignments", ASSIGNMENT_TABLES, "dropboxid")
    return assignments_audit.union(audit_report("posts", POST_TABLES, "topicid"))


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all of ``discussion_posts`` as CSV and read it back losslessly.

    Nulls stay distinct from empty strings, and line breaks, spaces and microseconds are preserved.
    """
    posts = read_table(spark, data_dir, "discussion_posts")
    return Run.start(spark, "tables").export(posts, "discussion_posts").read()


def spreadsheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the warehouse's post dates for spreadsheets, flagging those that would fail a report.

    Returns one row per post, with a ``status`` of 'ok', 'missing' or 'invalid'. Timestamps are
    converted to UTC, and formatting truncates fractional seconds.
    """
    posts = read_table(spark, data_dir, "edw_posts")
    validated_df = courses.validate_dates(posts, "dateposted", "posted_at")
    return validated_df.select("row_no", "status", "posted_at", "spreadsheet_time")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's HTML body to normalized plain text.

    Tags are stripped without inserting a space, entities are decoded once, and case and whitespace
    are normalized. A null body becomes an empty string.
    """
    posts = read_table(spark, data_dir, "discussion_posts")
    return posts.select("postid", markup.html_to_text(F.col("body")).alias("body_text"))
