"""Queries over the mirrored course tables of one site."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.plans.learning import activity, discussions, grades, predictions
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.tables import read_tables

_ENROLLMENTS_TABLE = "user_enrollments"
_POSTS_TABLE = "discussion_posts"
_SUBMISSIONS_TABLE = "assignment_submissions"
_SUMMARY_TABLE = "assignment_summary"


def assignment_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize submissions, grading, scores, late work and feedback read per assignment.

    Scores are reported as mean and median, and only finite scores count as grades. Assignments with
    no submissions have counts of 0. Duplicate rows count once; repeat attempts count separately.
    """
    return grades.summarize_assignments(
        *read_tables(spark, data_dir, _SUMMARY_TABLE, _SUBMISSIONS_TABLE)
    )


def course_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's points per course, using the latest graded attempt per assignment.

    Assignments worth no points are excluded. With extra credit, ``grade_percent`` can exceed 100.
    """
    return grades.build_gradebook(
        *read_tables(spark, data_dir, _SUBMISSIONS_TABLE, _SUMMARY_TABLE)
    )


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the assignments that enrolled learners have not submitted.

    Returns one row per learner and missing assignment in their course, regardless of due date.
    Withdrawn learners are excluded. Ungraded submissions count as submitted.
    """
    return grades.find_missing_submissions(
        *read_tables(
            spark, data_dir, _ENROLLMENTS_TABLE, _SUMMARY_TABLE, _SUBMISSIONS_TABLE
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of each course's percentage scores.

    Each estimate is an observed score from the course, with a rank error of at most 0.05%.
    """
    tables = read_tables(spark, data_dir, _SUBMISSIONS_TABLE, _SUMMARY_TABLE)
    return grades.estimate_score_quantiles(
        *tables, {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )


def learner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics per learner and course, including inactive learners.

    Returns distinct counts of assignments, posts and active days, plus the last activity and the
    longest gap between consecutive active days.
    """
    return activity.compute_engagement(
        *read_tables(
            spark, data_dir, _ENROLLMENTS_TABLE, _SUBMISSIONS_TABLE, _POSTS_TABLE
        )
    )


def cluster_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster learners into four engagement segments based on their submissions and posts.

    Returns one row per learner and course, with the counts used as k-means features. Segment 0 is
    the least active.
    """
    return activity.cluster_by_engagement(learner_engagement(spark, data_dir))


def weekly_course_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions, posts and active users per course and week.

    Weeks start on Monday. ``user_change`` is the change in active users from the previous calendar
    week, even if that week had no activity.
    """
    return activity.aggregate_weekly_activity(
        *read_tables(spark, data_dir, _SUBMISSIONS_TABLE, _POSTS_TABLE)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day active users across the institution.

    Returns one row per day with a submission or post. ``activity_count`` is exact, and the
    estimates have a standard error below 1%.
    """
    return activity.estimate_active_users(
        *read_tables(spark, data_dir, _SUBMISSIONS_TABLE, _POSTS_TABLE)
    )


def org_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up submissions and posts from courses to all ancestor organizational units.

    Returns one row per unit. Each descendant counts once, even if it is reachable through multiple
    paths or a cycle.
    """
    tables = read_tables(
        spark, data_dir, "organizational_units", _SUBMISSIONS_TABLE, _POSTS_TABLE
    )
    return activity.roll_up_units(*tables)


def topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts, replies, authors, unanswered threads and time span per discussion topic.

    Counts use distinct IDs. A thread is unanswered if no post in any topic has it as its parent.
    """
    return discussions.summarize_topics(
        *read_tables(spark, data_dir, "discussion_topics", _POSTS_TABLE)
    )


def reply_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's thread root and depth, with no depth limit.

    A post's ``status`` is 'rooted', 'orphaned' if an ancestor is missing, or 'cycle' if its parent
    chain contains a cycle. Posts that aren't rooted have no root or depth.
    """
    return discussions.find_thread_roots(*read_tables(spark, data_dir, _POSTS_TABLE))


def discussion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each course's reply graph, including isolated authors.

    Returns one row per course and author. ``group_id`` is the smallest user ID in the component.
    """
    return discussions.find_reply_components(
        *read_tables(spark, data_dir, _POSTS_TABLE)
    )


def predict_submission_scores(
    spark: SparkSession, data_dir: str, split: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict the scores of newer submissions from earlier graded work.

    Returns one row per learner and assignment whose latest attempt is dated on or after ``split``,
    graded or not. The prediction error on graded attempts is exported as ``metrics``.
    """
    tables = read_tables(spark, data_dir, _SUBMISSIONS_TABLE, _SUMMARY_TABLE)
    prediction = predictions.predict_scores(*tables, split)
    Run.start(spark, "score-model").export(prediction.metrics, "metrics")
    return prediction.rows


def predict_withdrawal(
    spark: SparkSession, data_dir: str, split: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict withdrawal risk for the current term's learners from their first four weeks.

    The model is trained on learners who started before ``split`` and scores the rest. Its ROC AUC
    on that holdout set is exported as ``metrics``.
    """
    tables = read_tables(
        spark,
        data_dir,
        _ENROLLMENTS_TABLE,
        _SUBMISSIONS_TABLE,
        _POSTS_TABLE,
        _SUMMARY_TABLE,
    )
    prediction = predictions.predict_withdrawals(*tables, split)
    Run.start(spark, "withdrawal-model").export(prediction.metrics, "metrics")
    return prediction.rows
