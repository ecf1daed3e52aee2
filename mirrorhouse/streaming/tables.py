"""Streaming jobs over table rows: submissions, posts and the two text exports."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings, quoted
from mirrorhouse.operators import diff
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.plans.learning.grades import LEARNER_ASSIGNMENT_KEY
from mirrorhouse.plans.reports import courses
from mirrorhouse.streaming.job import (
    StreamingJob,
    create_append_writer,
    create_upsert_job,
)


def assignments_report(
    submissions: DataFrame, summary: DataFrame, units: DataFrame, folder: str
) -> StreamingJob:
    """Append incoming submissions to the assignments report in ``{folder}/table``."""
    spark = submissions.sparkSession
    path = f"{folder}/table"
    report = courses.assignments(submissions, summary, units)
    read_result = partial(spark.read.schema(report.schema).parquet, path)
    return StreamingJob(
        spark, folder, {"table": create_append_writer(report, path)}, read_result
    )


def latest_submissions(submissions: DataFrame, folder: str) -> StreamingJob:
    """Upsert each learner's latest submission per assignment; older rows never replace newer ones.

    Ties are broken by highest score, then by feedback having been read. Rows with a null key column
    are appended to ``{folder}/quarantine``.
    """
    order_cols = ["lastsubmissiondate", "score", "feedbackisread"]
    valid_df = submissions.dropna(subset=LEARNER_ASSIGNMENT_KEY).select(
        *LEARNER_ASSIGNMENT_KEY, *order_cols
    )
    latest_df = latest_per_key(valid_df, LEARNER_ASSIGNMENT_KEY, order_cols)
    has_null_key = F.greatest(*map(F.isnull, LEARNER_ASSIGNMENT_KEY))
    quarantine_writer = create_append_writer(
        submissions.filter(has_null_key), f"{folder}/quarantine"
    )
    return create_upsert_job(
        latest_df, LEARNER_ASSIGNMENT_KEY, folder, quarantine=quarantine_writer
    )


def daily_posts(posts: DataFrame, folder: str) -> StreamingJob:
    """Maintain exact counts of distinct posts, replies and authors per course and day.

    State has one row per ID instead of one set per day, avoiding partition skew from busy courses.
    """
    group_cols = ["orgunitid", "post_date"]
    id_by_metric = {
        "post_count": F.col("postid"),
        "reply_count": F.when(F.col("isreply"), F.col("postid")),
        "author_count": F.col("userid"),
    }
    unpivoted_df = posts.dropna(subset=["postid", "orgunitid", "dateposted"]).select(
        "orgunitid",
        F.col("dateposted").cast("date").alias("post_date"),
        explode_mappings(
            *(
                {"count": F.lit(name), "id": id_col}
                for name, id_col in id_by_metric.items()
            )
        ),
    )
    deduplicated_df = unpivoted_df.filter("id IS NOT NULL").dropDuplicates()
    counts = [F.count_if(F.col("count") == name).alias(name) for name in id_by_metric]
    return create_upsert_job(
        deduplicated_df.groupBy(group_cols).agg(*counts), group_cols, folder
    )


def open_differences(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    html_columns: Collection[str],
    folder: str,
) -> StreamingJob:
    """Maintain the rows seen exactly once; a duplicate on either side deletes a row permanently."""
    normalized_df = diff.normalize_table(
        diff.union_sides(left, right, columns), columns, html_columns
    )
    changes = diff.count_rows_by_side(normalized_df, columns).select(
        *map(quoted, columns),
        diff.side_label().alias("source"),
        (~diff.is_singleton()).alias("deleted"),
    )
    return create_upsert_job(changes, columns, folder)
