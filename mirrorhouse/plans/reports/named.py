"""Run named SQL queries in order and export the results with a shared run timestamp."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.functions.columns import quoted
from mirrorhouse.functions.times import run_stamp
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.session import temporary_settings
from mirrorhouse.sinks.csv import CsvExport, export_csv
from mirrorhouse.sources.archives import DEFAULT_SITE

# ANSI SQL: "name" is an identifier and TIMESTAMP has no time zone. Stored timestamps are UTC.
_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}

# Maps the C format codes that ``strftime(format, time)`` accepts in queries to Spark patterns.
# ``%%`` is a literal percent sign, and any other code raises an error.
STRFTIME_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%-m": "M",
    "%B": "MMMM",
    "%b": "MMM",
    "%d": "dd",
    "%-d": "d",
    "%j": "DDD",
    "%A": "EEEE",
    "%a": "EEE",
    "%H": "HH",
    "%-H": "H",
    "%I": "hh",
    "%-I": "h",
    "%p": "a",
    "%M": "mm",
    "%S": "ss",
    "%f": "SSSSSS",
}

ASSIGNMENTS_SQL = """
SELECT orgunitid, unit.code AS coursecode, unit.name AS coursename,
       dropboxid, assignment.name AS assignname,
       submitterid AS userid, submission.score AS userpoints, possiblescore AS maxpoints,
       feedbackisread,
       date_format(feedbackreaddate, 'MM/dd/yyyy HH:mm:ss') AS feedbackreaddate,
       date_format(lastsubmissiondate, 'MM/dd/yyyy HH:mm:ss') AS lastsubmissiondate,
       date_format(submission.completiondate, 'MM/dd/yyyy HH:mm:ss') AS completiondate
FROM organizational_units AS unit
JOIN assignment_summary AS assignment USING (orgunitid)
JOIN assignment_submissions AS submission USING (orgunitid, dropboxid)
WHERE orgunitid IN ({courses})
"""

POSTS_SQL = """
SELECT orgunitid, unit.code AS coursecode, unit.name AS coursename,
       topic.name AS topicname, thread, postid,
       date_format(dateposted, 'MM/dd/yyyy HH:mm:ss') AS dateposted,
       isreply, post.score, post.userid
FROM organizational_units AS unit
JOIN discussion_topics AS topic USING (orgunitid)
JOIN discussion_posts AS post USING (orgunitid, topicid)
WHERE orgunitid IN ({courses})
"""


def build_standard_queries(course_ids: Collection[int]) -> dict[str, str]:
    """Return the assignments and posts report SQL for the given courses, keyed by query name."""
    id_list = ", ".join(str(int(course_id)) for course_id in course_ids) or "NULL"
    templates = {"assignments": ASSIGNMENTS_SQL, "posts": POSTS_SQL}
    return {name: sql.format(courses=id_list) for name, sql in templates.items()}


def export_queries(
    spark: SparkSession,
    queries: Mapping[str, str],
    tables: Mapping[str, DataFrame],
    output_dir: str,
    timestamp: str | None = None,
    single_file: bool = False,
) -> dict[str, CsvExport]:
    """Export each query to ``{output_dir}/{name}_{timestamp}.csv``, with ``tables`` as temp views.

    Raises on the first failed query; earlier exports are not rolled back.
    """
    if invalid_names := [
        name for name in queries if "/" in name or name.startswith((".", "_"))
    ]:
        raise ValueError(f"these query names can't name an export: {invalid_names}")
    timestamp = timestamp or run_stamp()
    with temporary_settings(spark, _SQL_SETTINGS):
        for name, table in tables.items():
            table.createOrReplaceTempView(quoted(name))
        _register_strftime(spark)
        return {
            name: export_csv(spark.sql(sql), output_dir, name, timestamp, single_file)
            for name, sql in queries.items()
        }


def export_mirror_queries(
    mirror: Mirror,
    queries: Mapping[str, str],
    output_dir: str,
    site: str = DEFAULT_SITE,
    timestamp: str | None = None,
    single_file: bool = False,
) -> dict[str, CsvExport]:
    """Run ``export_queries`` on one site, loading only tables whose names appear in the SQL."""
    sql_text = " ".join(queries.values()).lower()
    referenced_names = [
        name for name in mirror.table_names(site) if name and name.lower() in sql_text
    ]
    tables = {name: mirror.table(name, site) for name in referenced_names}
    return export_queries(
        mirror.spark, queries, tables, output_dir, timestamp, single_file
    )


def _register_strftime(spark: SparkSession) -> None:
    """Register a ``strftime`` SQL UDF. Spark inlines it, pruning unused codes for literal formats."""
    # Use a Unicode noncharacter as a placeholder for literal percent signs during substitution.
    body = r"replace(layout, '%%', '\uFFFF')"
    for code, pattern in STRFTIME_CODES.items():
        replacement = (
            f"if(contains(layout, '{code}'), date_format(moment, '{pattern}'), '')"
        )
        body = f"replace({body}, '{code}', {replacement})"
    is_supported = f"layout RLIKE '^(?:[^%]|%%|{'|'.join(STRFTIME_CODES)})*+$'"
    error_expr = "raise_error('strftime does not support a code in ' || layout)"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION strftime(layout STRING, moment TIMESTAMP_NTZ)"
        rf" RETURNS STRING RETURN if(NOT {is_supported}, {error_expr}, replace({body}, '\uFFFF', '%'))"
    )
