"""Scores, gradebooks and missing submissions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import finite_or_null, is_true
from mirrorhouse.operators.groups import GROUP_ROWS, find_large_groups
from mirrorhouse.operators.joins import fan_out_join, lookup_join
from mirrorhouse.operators.ordering import exact_medians, latest_per_key
from mirrorhouse.workspace import checkpoint, kept_on_disk, stage

ASSIGNMENT_KEY = ["orgunitid", "dropboxid"]
LEARNER_ASSIGNMENT_KEY = [*ASSIGNMENT_KEY, "submitterid"]


def with_percent_scores(submissions: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``worth`` (possible score) and ``percent``, keeping only rows with ``worth > 0``."""
    possible_scores = summary.groupBy(ASSIGNMENT_KEY).agg(
        F.max(finite_or_null(F.col("possiblescore"))).alias("worth")
    )
    joined = lookup_join(
        submissions, possible_scores.filter("worth > 0"), ASSIGNMENT_KEY
    )
    return joined.withColumn(
        "percent", 100 * finite_or_null(F.col("score")) / F.col("worth")
    )


def get_latest_attempts(submissions: DataFrame) -> DataFrame:
    """Return each learner's latest attempt per assignment; ties go to the highest finite score."""
    attempts = submissions.dropna(subset=LEARNER_ASSIGNMENT_KEY).select(
        *LEARNER_ASSIGNMENT_KEY,
        "lastsubmissiondate",
        finite_or_null(F.col("score")).alias("score"),
    )
    return latest_per_key(
        attempts, LEARNER_ASSIGNMENT_KEY, ["lastsubmissiondate", "score"]
    )


def get_latest_due_dates(summary: DataFrame) -> DataFrame:
    """Return the latest ``duedate`` for each assignment."""
    assignments = summary.dropna(subset=ASSIGNMENT_KEY).groupBy(ASSIGNMENT_KEY)
    return assignments.agg(F.max("duedate").alias("duedate"))


def summarize_assignments(
    summary: DataFrame, submissions: DataFrame, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Compute submission, submitter, grading, score, lateness and feedback metrics per assignment.

    Exact duplicates count once; resubmissions count separately. The median is exact. Each
    assignment is aggregated in the same task as its due date join, except for skewed assignments
    with more than ``group_rows`` submissions, which are distributed across tasks.
    """
    assignments = get_latest_due_dates(summary)
    points = finite_or_null(F.col("score")).alias("points")
    attempt_columns = [
        *LEARNER_ASSIGNMENT_KEY,
        "lastsubmissiondate",
        "duedate",
        "feedbackisread",
        points,
    ]
    skewed_keys = find_large_groups(submissions, ASSIGNMENT_KEY, group_rows)

    skewed_submissions = submissions.join(
        skewed_keys, ASSIGNMENT_KEY, "left_semi"
    ).distinct()
    skewed_attempts = checkpoint(
        lookup_join(skewed_submissions, assignments, ASSIGNMENT_KEY).select(
            attempt_columns
        )
    )
    # Join first so that deduplication and all aggregations can reuse the join's partitioning.
    regular_submissions = lookup_join(
        submissions.join(skewed_keys, ASSIGNMENT_KEY, "left_anti"),
        assignments,
        ASSIGNMENT_KEY,
    )
    with kept_on_disk(
        regular_submissions.dropDuplicates(submissions.columns).select(attempt_columns)
    ) as regular_attempts:
        totals = _aggregate_attempts(regular_attempts, group_rows).union(
            _aggregate_attempts(skewed_attempts, group_rows)
        )
        count_columns = [name for name in totals.columns if name.endswith("_count")]
        return stage(
            assignments.drop("duedate")
            .join(totals, ASSIGNMENT_KEY, "left")
            .fillna(0, count_columns)
        )


def _aggregate_attempts(attempts: DataFrame, group_rows: int) -> DataFrame:
    totals = attempts.groupBy(ASSIGNMENT_KEY).agg(
        F.count("*").alias("submission_count"),
        F.count_distinct("submitterid").alias("submitter_count"),
        F.count("points").alias("graded_count"),
        F.avg("points").alias("mean_score"),
        F.count_if(F.col("lastsubmissiondate") > F.col("duedate")).alias("late_count"),
        F.count_if("feedbackisread").alias("feedback_read_count"),
    )
    medians = exact_medians(
        attempts, ASSIGNMENT_KEY, "points", "median_score", group_rows
    )
    return totals.join(medians, ASSIGNMENT_KEY, "left").select(
        *ASSIGNMENT_KEY,
        "submission_count",
        "submitter_count",
        "graded_count",
        "mean_score",
        "median_score",
        "late_count",
        "feedback_read_count",
    )


def build_gradebook(submissions: DataFrame, summary: DataFrame) -> DataFrame:
    """Sum each learner's points per course, using the latest graded attempt per assignment."""
    graded = get_latest_attempts(
        submissions.filter(finite_or_null(F.col("score")).isNotNull())
    )
    scored = with_percent_scores(graded, summary).withColumnRenamed(
        "submitterid", "userid"
    )
    return scored.groupBy("orgunitid", "userid").agg(
        F.count("*").alias("graded_count"),
        F.sum("score").alias("userpoints"),
        F.sum("worth").alias("maxpoints"),
        (100 * F.sum("score") / F.sum("worth")).alias("grade_percent"),
    )


def find_missing_submissions(
    enrollments: DataFrame, summary: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return each enrolled learner's unsubmitted assignments, excluding withdrawn learners."""
    is_active_learner = F.bool_or(F.col("rolename") == "Learner") & ~is_true(
        F.bool_or("withdrawn")
    )
    grouped_enrollments = enrollments.dropna(subset=["orgunitid", "userid"]).groupBy(
        "orgunitid", "userid"
    )
    learners = (
        grouped_enrollments.agg(is_active_learner.alias("stayed"))
        .filter("stayed")
        .drop("stayed")
    )
    expected = fan_out_join(learners, get_latest_due_dates(summary), ["orgunitid"])
    submitted = submissions.selectExpr(
        *ASSIGNMENT_KEY, "submitterid AS userid"
    ).distinct()
    missing = expected.join(submitted, submitted.columns, "left_anti")
    return missing.select("orgunitid", "userid", "dropboxid", "duedate")


def estimate_score_quantiles(
    submissions: DataFrame,
    summary: DataFrame,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate named percentage score quantiles per course, within ``1 / accuracy`` rank error."""
    graded = with_percent_scores(submissions, summary).filter("percent IS NOT NULL")
    course_stats = graded.groupBy("orgunitid").agg(
        F.count("*").alias("graded_count"),
        F.approx_percentile("percent", list(quantiles.values()), accuracy).alias(
            "found"
        ),
    )
    quantile_columns = [
        F.col("found")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return course_stats.select("orgunitid", "graded_count", *quantile_columns)
