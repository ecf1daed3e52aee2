"""The assignments report and the posts report, and an audit of their joins.

Both are plain inner joins: a fact without its assignment, topic or course disappears, and a
repeated key multiplies it. ``audit_joins`` shows where that happens.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import sum_where
from mirrorhouse.functions.markup import html_to_text
from mirrorhouse.functions.text import is_missing
from mirrorhouse.functions.times import parse_time, format_spreadsheet_time
from mirrorhouse.workspace import stage


def assignments(
    submissions: DataFrame,
    summary: DataFrame,
    units: DataFrame,
    courses: Collection[int] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Submissions of ``courses`` (or of all) with course, assignment, points and dates.

    ``within`` names columns, such as the site, that all inputs have and that joins must match too.
    """
    objects = summary.selectExpr(
        *within,
        "orgunitid",
        "dropboxid",
        "name AS assignname",
        "possiblescore AS maxpoints",
    )
    return _join_dimensions(
        submissions, objects, "dropboxid", units, courses, within
    ).select(
        *within,
        "orgunitid",
        "coursecode",
        "coursename",
        "dropboxid",
        "assignname",
        F.col("submitterid").alias("userid"),
        F.col("score").alias("userpoints"),
        "maxpoints",
        "feedbackisread",
        *map(
            _format_time_column,
            ("feedbackreaddate", "lastsubmissiondate", "completiondate"),
        ),
    )


def posts(
    discussion_posts: DataFrame,
    topics: DataFrame,
    units: DataFrame,
    courses: Collection[int] | None = None,
    within: Sequence[str] = (),
    with_text: bool = False,
) -> DataFrame:
    """Posts of ``courses`` (or of all) with course, topic, date and maybe the body as text."""
    objects = topics.selectExpr(*within, "orgunitid", "topicid", "name AS topicname")
    text = [html_to_text(F.col("body")).alias("body_text")] if with_text else []
    return _join_dimensions(
        discussion_posts, objects, "topicid", units, courses, within
    ).select(
        *within,
        "orgunitid",
        "coursecode",
        "coursename",
        "topicname",
        "thread",
        "postid",
        _format_time_column("dateposted"),
        "isreply",
        "score",
        "userid",
        *text,
    )


def _format_time_column(name: str) -> Column:
    return format_spreadsheet_time(F.col(name)).alias(name)


def _join_dimensions(
    facts: DataFrame,
    objects: DataFrame,
    object_id: str,
    units: DataFrame,
    courses: Collection[int] | None,
    within: Sequence[str],
) -> DataFrame:
    """Join the two small tables first and measure the result.

    If it is small enough to broadcast, facts aren't shuffled at all; else once, by the finer key.
    """
    if courses is not None:
        is_chosen = F.col("orgunitid").isin(*courses)
        facts, objects, units = (
            table.filter(is_chosen) for table in (facts, objects, units)
        )
    course = [*within, "orgunitid"]
    names = units.selectExpr(*course, "code AS coursecode", "name AS coursename")
    return facts.join(stage(objects.join(names, course)), [*course, object_id])


def audit_joins(
    facts: DataFrame, objects: DataFrame, object_id: str, units: DataFrame
) -> DataFrame:
    """Per course: the facts that a report drops or multiplies, from key counts without the join."""

    def counted(table: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        return table.groupBy(*key).agg(F.count("*").alias(name))

    key = ["orgunitid", object_id]
    per_object = counted(facts, key, "facts").join(
        counted(objects, key, "objects"), key, "left"
    )
    per_course = per_object.groupBy("orgunitid").agg(
        F.sum("facts").alias("fact_rows"),
        sum_where(F.col("objects") >= 1, "facts").alias("matched"),
        sum_where(F.col("objects") > 1, "facts").alias("matched_repeatedly"),
        F.sum(F.col("facts") * F.col("objects")).alias("matches"),
    )
    multiplied = (
        F.when(F.col("units") > 1, F.col("matched"))
        .when(F.col("units") == 1, F.col("matched_repeatedly"))
        .otherwise(0)
    )
    return per_course.join(
        counted(units, ["orgunitid"], "units"), "orgunitid", "left"
    ).select(
        "orgunitid",
        "fact_rows",
        (F.col("fact_rows") - F.col("matched")).alias("no_object_rows"),
        F.when(F.isnull("units"), F.col("fact_rows"))
        .otherwise(0)
        .alias("no_unit_rows"),
        multiplied.alias("multiplied_rows"),
        F.zeroifnull(F.col("matches") * F.col("units")).alias("report_rows"),
    )


def validate_dates(table: DataFrame, column: str, instant: str) -> DataFrame:
    """Add the ``status`` of a column of time text, its UTC ``instant`` and ``spreadsheet_time``."""
    parsed = table.withColumn(instant, parse_time(F.col(column)))
    status = (
        F.when(F.col(instant).isNotNull(), "ok")
        .when(is_missing(F.col(column)), "missing")
        .otherwise("invalid")
    )
    formatted = format_spreadsheet_time(F.col(instant))
    return parsed.withColumns({"status": status, "spreadsheet_time": formatted})
