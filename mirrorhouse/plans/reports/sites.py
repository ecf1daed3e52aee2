"""Build each standard report across all sites of a mirror in a single query.

Each site's schemas were inferred from its own export, so a column may be missing or have an
incompatible type. Such sites are reported and skipped without failing the others.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings
from mirrorhouse.functions.fields import lowercase_header, header_index
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.reports import courses
from mirrorhouse.sinks.typed_tables import read_tables
from mirrorhouse.workspace import stage

RequiredSchemas = Mapping[str, Mapping[str, str]]

_UNIT_COLUMN_TYPES = {"orgunitid": "bigint", "code": "string", "name": "string"}

# The tables, columns and data types that each report requires.
ASSIGNMENTS_REQUIRED_SCHEMAS: RequiredSchemas = {
    "assignment_submissions": {
        "orgunitid": "bigint",
        "dropboxid": "bigint",
        "submitterid": "bigint",
        "score": "double",
        "feedbackisread": "boolean",
        "feedbackreaddate": "timestamp",
        "lastsubmissiondate": "timestamp",
        "completiondate": "timestamp",
    },
    "assignment_summary": {
        "orgunitid": "bigint",
        "dropboxid": "bigint",
        "name": "string",
        "possiblescore": "double",
    },
    "organizational_units": _UNIT_COLUMN_TYPES,
}
POSTS_REQUIRED_SCHEMAS: RequiredSchemas = {
    "discussion_posts": {
        "orgunitid": "bigint",
        "topicid": "bigint",
        "postid": "bigint",
        "userid": "bigint",
        "thread": "string",
        "dateposted": "timestamp",
        "isreply": "boolean",
        "score": "double",
    },
    "discussion_topics": {"orgunitid": "bigint", "topicid": "bigint", "name": "string"},
    "organizational_units": _UNIT_COLUMN_TYPES,
}


class SiteReport(NamedTuple):
    """A report's ``rows``, plus the ``site``, ``table_name`` and ``problem`` for skipped sites."""

    rows: DataFrame
    problems: DataFrame


def build_site_assignments_report(mirror: Mirror) -> SiteReport:
    """Build the assignments report for all courses across all sites."""
    tables, schema_errors = read_across_sites(mirror, ASSIGNMENTS_REQUIRED_SCHEMAS)
    return SiteReport(courses.assignments(*tables, within=["site"]), schema_errors)


def build_site_posts_report(mirror: Mirror) -> SiteReport:
    """Build the posts report for all courses across all sites."""
    tables, schema_errors = read_across_sites(mirror, POSTS_REQUIRED_SCHEMAS)
    return SiteReport(courses.posts(*tables, within=["site"]), schema_errors)


def read_across_sites(
    mirror: Mirror, required_schemas: RequiredSchemas
) -> tuple[list[DataFrame], DataFrame]:
    """Read the required tables, with a ``site`` column, from sites where all pass validation.

    Also returns the other sites' schema errors. The manifest is never collected: executors list
    and read the part files, so the number of sites is not limited by the driver.
    """
    is_valid_site = F.count("problem").over(Window.partitionBy("site")) == 0
    validated_df = stage(
        validate_table_schemas(mirror, required_schemas).withColumn(
            "usable", is_valid_site
        )
    )
    usable_df = validated_df.filter("usable").select(
        "site", "table_name", "location", "places"
    )
    tables = [
        read_tables(usable_df.filter(F.col("table_name") == name), mirror.root, columns)
        for name, columns in required_schemas.items()
    ]
    return tables, validated_df.filter("problem IS NOT NULL").select(
        "site", "table_name", "problem"
    )


def validate_table_schemas(
    mirror: Mirror, required_schemas: RequiredSchemas
) -> DataFrame:
    """Return ``location``, column indices (``places``) and any ``problem`` per site and table."""
    required_columns = [
        {
            "table_name": F.lit(table),
            "no": F.lit(index),
            "name": F.lit(name),
            "kind": F.lit(dtype),
        }
        for table, columns in required_schemas.items()
        for index, (name, dtype) in enumerate(columns.items())
    ]
    column_indices = F.sort_array(F.collect_list(F.struct("no", "place")))["place"]
    schema_errors = F.array_join(
        F.sort_array(F.collect_set(_column_type_error())), "; "
    )
    sites = mirror.manifest.read().select("site").distinct()
    return (
        sites.select("site", explode_mappings(*required_columns))
        .join(mirror.tables(), ["site", "table_name"], "left")
        .withColumn(
            "place",
            header_index(F.col("name"), lowercase_header(F.col("column_names"))),
        )
        .withColumn("found", F.get("column_types", "place"))
        .groupBy("site", "table_name", "location")
        .agg(
            column_indices.alias("places"),
            F.nullif(schema_errors, F.lit("")).alias("problem"),
        )
    )


def _column_type_error() -> Column:
    """Return an error message for a missing table, missing column or type mismatch, else null."""
    actual, expected = F.col("found"), F.col("kind")
    widened = (
        F.when(actual == "bigint", "double")
        .when(actual == "date", "timestamp")
        .otherwise(actual)
    )
    is_compatible = expected.isin(actual, widened, "string") | (
        F.get("value_counts", "place") == 0
    )
    return (
        F.when(F.isnull("location"), "no such table")
        .when(F.col("place") < 0, F.format_string("no column %s", "name"))
        .when(
            ~is_compatible,
            F.format_string("%s is %s, not %s", "name", actual, expected),
        )
    )
