"""Schemas and readers for the Parquet source tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.functions.names import is_archive
from mirrorhouse.session import configure_session

PREVIOUS = "dhub_previous"
CURRENT = "dhub_current"
WAREHOUSE = "edw"

POST_COLUMNS = (
    "postid",
    "orgunitid",
    "topicid",
    "thread",
    "userid",
    "dateposted",
    "isreply",
    "score",
    "body",
)
POST_HTML_COLUMNS = ("body",)

_TEXT_POSTS_SCHEMA = "row_no bigint, " + ", ".join(
    f"{name} string" for name in POST_COLUMNS
)
_FILES_SCHEMA = (
    "site string, folder string, file_name string, modified_at timestamp_ntz,"
    " download_link string, content binary"
)

SCHEMAS = {
    "export_files": _FILES_SCHEMA,
    "foreign_files": _FILES_SCHEMA,
    "csv_lines": "line_no bigint, file_name string, line_text string",
    "api_responses": "link string, site string, kind string, fetched_at timestamp_ntz, body string",
    "dhub_posts": _TEXT_POSTS_SCHEMA,
    "edw_posts": _TEXT_POSTS_SCHEMA,
    "organizational_units": (
        "orgunitid bigint, code string, name string, orgunittype string, parentorgunitid bigint,"
        " startdate timestamp_ntz"
    ),
    "assignment_summary": (
        "dropboxid bigint, orgunitid bigint, name string, possiblescore double,"
        " duedate timestamp_ntz"
    ),
    "assignment_submissions": (
        "dropboxid bigint, orgunitid bigint, submitterid bigint, score double,"
        " feedbackisread boolean, feedbackreaddate timestamp_ntz,"
        " lastsubmissiondate timestamp_ntz, completiondate timestamp_ntz"
    ),
    "discussion_topics": "topicid bigint, orgunitid bigint, name string",
    "discussion_posts": (
        "postid bigint, orgunitid bigint, topicid bigint, thread string, parentpostid bigint,"
        " userid bigint, dateposted timestamp_ntz, isreply boolean, score double, body string"
    ),
    "user_enrollments": (
        "orgunitid bigint, userid bigint, rolename string, enrollmentdate timestamp_ntz,"
        " withdrawn boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``{data_dir}/{name}.parquet`` with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_archives(
    spark: SparkSession, data_dir: str, *folders: str, table: str = "export_files"
) -> DataFrame:
    """Read the archives in a file table, optionally filtered to the given export folders."""
    archives = read_table(spark, data_dir, table).filter(is_archive(F.col("file_name")))
    return archives.filter(F.col("folder").isin(*folders)) if folders else archives
