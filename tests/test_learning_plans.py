"""Tests for shuffles in course summaries, and that skew handling does not change results."""

from datetime import datetime
from unittest.mock import patch

import pytest

from mirrorhouse.operators.ordering import exact_medians
from mirrorhouse.plans.learning import activity, grades
from mirrorhouse.session import temporary_settings
from mirrorhouse.sources.tables import SCHEMAS, read_tables
from mirrorhouse.statements import read_statement
from tests.support.compare import assert_rows_equal, get_executed_plan, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


@pytest.fixture
def submissions(spark):
    # Synthetic rows: assignment, course, user, score, feedback-read flag and three timestamps.
    late_submission = (1, 7, 100, 4.0, True, None, march_datetime(9), None)
    rows = [
        *[late_submission] * 3,
        (*late_submission[:-1], march_datetime(10)),
        (1, 7, 101, 1.0, False, None, march_datetime(5), None),
        (1, 7, None, 7.0, None, None, None, None),
        (2, 7, 100, float("nan"), None, None, march_datetime(2), None),
        (9, 7, 100, 5.0, True, None, march_datetime(3), None),
        (None, 7, 101, 5.0, True, None, None, None),
        (1, None, 100, 5.0, True, None, march_datetime(20), None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["assignment_submissions"])


@pytest.fixture
def summary(spark):
    due_dates = [
        (1, march_datetime(1)),
        (1, march_datetime(5)),
        (2, None),
        (3, march_datetime(1)),
        (None, march_datetime(1)),
    ]
    rows = [(dropboxid, 7, None, None, duedate) for dropboxid, duedate in due_dates]
    return spark.createDataFrame(rows, SCHEMAS["assignment_summary"])


@pytest.fixture
def posts(spark):
    # Synthetic rows: post ID, user ID and timestamp.
    post_records = [
        *[(1, 100, march_datetime(3))] * 2,
        (1, 100, march_datetime(4)),
        (None, 100, None),
        (2, None, None),
    ]
    rows = [
        (post_id, 7, None, None, None, user_id, posted_at, None, None, None)
        for post_id, user_id, posted_at in post_records
    ]
    return spark.createDataFrame(rows, SCHEMAS["discussion_posts"])


@pytest.fixture
def enrollments(spark):
    roles = [
        *((user_id, "Learner") for user_id in (100, 100, 101, 102, None)),
        (103, "Instructor"),
    ]
    rows = [(7, user_id, role, None, None) for user_id, role in roles]
    return spark.createDataFrame(rows, SCHEMAS["user_enrollments"])


def test_assignment_summary_handles_null_keys_duplicates_and_no_submissions(
    summary, submissions
):
    empty_metrics = (0, 0, 0, None, None, 0, 0)
    assert_rows_equal(
        grades.summarize_assignments(summary, submissions),
        [
            (7, 1, 4, 2, 4, 4.0, 4.0, 2, 2),
            (7, 2, 1, 1, 0, None, None, 0, 0),
            (7, 3, *empty_metrics),
        ],
    )
    assert_rows_equal(
        grades.summarize_assignments(summary, submissions.limit(0)),
        [(7, dropboxid, *empty_metrics) for dropboxid in (1, 2, 3)],
    )


def test_submissions_are_not_reshuffled_after_due_date_join(
    spark, summary, submissions, capsys
):
    plans, captured_dfs = [], []

    def spy_exact_medians(attempts_df, *args):
        plans.append(
            get_executed_plan(
                attempts_df.groupBy(grades.ASSIGNMENT_KEY).count(), capsys
            )
        )
        captured_dfs.append(attempts_df)
        return exact_medians(attempts_df, *args)

    with temporary_settings(spark, NO_BROADCAST_CONF), patch.object(
        grades, "exact_medians", spy_exact_medians
    ):
        grades.summarize_assignments(summary, submissions)
    post_join_plan, join_node, _ = plans[0].partition("SortMergeJoin")
    assert join_node and "Exchange" not in post_join_plan
    assert not any(attempts_df.storageLevel.useDisk for attempts_df in captured_dfs)


def test_skew_handling_preserves_assignment_summary(spark, data_dir):
    tables = read_tables(
        spark, data_dir, "assignment_summary", "assignment_submissions"
    )
    expected = run_sql(data_dir, read_statement("assignment_score_summary")).fetchall()
    assert_rows_equal(grades.summarize_assignments(*tables, group_rows=5), expected)


@pytest.mark.parametrize("options", [{}, {"group_rows": 1}])
def test_engagement_handles_null_keys_duplicates_and_no_activity(
    enrollments, submissions, posts, options
):
    empty_metrics = (0, 0, 0, None, None)
    assert_rows_equal(
        activity.compute_engagement(enrollments, submissions, posts, **options),
        [
            (7, 100, 3, 1, 4, march_datetime(9), 5),
            (7, 101, 1, 0, 1, march_datetime(5), None),
            (7, 102, *empty_metrics),
        ],
    )
    assert_rows_equal(
        activity.compute_engagement(
            enrollments, submissions.limit(0), posts.limit(0), **options
        ),
        [(7, user_id, *empty_metrics) for user_id in (100, 101, 102)],
    )


def test_submissions_are_shuffled_once_by_learner(
    enrollments, submissions, posts, capsys
):
    plan = get_executed_plan(
        activity.compute_engagement(enrollments, submissions, posts), capsys
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("day#" in line for line in shuffles)
    assert plan.count("Scan ExistingRDD[dropboxid") == 1


def test_skew_handling_preserves_engagement_counts(spark, data_dir):
    table_names = "user_enrollments", "assignment_submissions", "discussion_posts"
    expected = run_sql(data_dir, read_statement("learner_engagement")).fetchall()
    assert_rows_equal(
        activity.compute_engagement(
            *read_tables(spark, data_dir, *table_names), group_rows=5
        ),
        expected,
    )
