"""Compare estimates with exact results, and models with simple baselines on held-out rows."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from mirrorhouse.plans.learning import queries
from mirrorhouse.statements import read_statement
from tests.support.compare import assert_rows_equal, run_sql

PERCENT_SCORES_SQL = """
    SELECT s.*, if(isfinite(score), 100 * score / worth, NULL) AS pct
    FROM assignment_submissions s
    JOIN (SELECT orgunitid, dropboxid, max(possiblescore) AS worth FROM assignment_summary
          WHERE isfinite(possiblescore) GROUP BY ALL) USING (orgunitid, dropboxid)
    WHERE worth > 0"""


def test_approx_active_users(spark, data_dir):
    sql = """
        WITH activity AS (
            SELECT * FROM (
                SELECT submitterid AS userid, lastsubmissiondate::DATE AS d
                FROM assignment_submissions
                UNION ALL SELECT userid, dateposted::DATE FROM discussion_posts)
            WHERE userid IS NOT NULL AND d IS NOT NULL)
        SELECT d, count(*), count(DISTINCT userid),
               (SELECT count(DISTINCT userid) FROM activity w WHERE w.d BETWEEN a.d - 27 AND a.d)
        FROM activity a GROUP BY d"""
    exact_rows = sorted(run_sql(data_dir, sql).fetchall())
    approx_rows = sorted(queries.approx_active_users(spark, data_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_score_quantiles(spark, data_dir):
    sql = f"SELECT orgunitid, list(pct) FROM ({PERCENT_SCORES_SQL}) WHERE pct IS NOT NULL GROUP BY ALL"
    scores_by_course = {
        course: sorted(scores) for course, scores in run_sql(data_dir, sql).fetchall()
    }
    rows = queries.approx_score_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(course, len(scores)) for course, scores in scores_by_course.items()],
    )
    for course, count, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            lower_rank = bisect_left(scores_by_course[course], estimate)
            upper_rank = bisect_right(scores_by_course[course], estimate)
            rank_error = min(
                abs(rank - quantile * count)
                for rank in range(lower_rank + 1, upper_rank + 1)
            )
            assert rank_error <= 0.01 * count + 1


def test_cluster_learners(spark, data_dir):
    rows = queries.cluster_learners(spark, data_dir).collect()
    engagement = run_sql(data_dir, read_statement("learner_engagement")).fetchall()
    assert_rows_equal([row[:5] for row in rows], [row[:5] for row in engagement])
    num_distinct_points = len({row[2:5] for row in rows})
    assert len({row[2:] for row in rows}) == num_distinct_points
    assert {row.segment for row in rows} == set(range(min(4, num_distinct_points)))
    if num_distinct_points < 4:
        return

    counts = np.array([row[2:5] for row in rows])
    segments = np.array([row.segment for row in rows])
    points = np.log1p(counts)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.99
    above_mean = counts > counts.mean(axis=0)
    assert compute_inertia(segments) <= compute_inertia(
        2 * above_mean[:, 0] + above_mean[:, 1]
    )


def test_predict_submission_scores(spark, data_dir):
    sql = f"""
        WITH kept AS (
            SELECT *, lastsubmissiondate < '2025-03-01' AS is_past FROM ({PERCENT_SCORES_SQL})
            WHERE submitterid IS NOT NULL AND lastsubmissiondate IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY orgunitid, dropboxid, submitterid
                                       ORDER BY lastsubmissiondate DESC, pct DESC NULLS LAST) = 1)
        SELECT orgunitid, dropboxid, submitterid, pct,
               coalesce(avg(pct) FILTER (is_past) OVER (PARTITION BY submitterid),
                        avg(pct) FILTER (is_past) OVER ())
        FROM kept QUALIFY NOT is_past"""
    baseline = run_sql(data_dir, sql).fetchall()
    rows = queries.predict_submission_scores(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in rows], [row[:4] for row in baseline])
    assert all(np.isfinite(row.predicted_percent) for row in rows)

    def compute_errors(predictions):
        return [
            predicted - actual
            for *_, actual, predicted in predictions
            if actual is not None
        ]

    if len(compute_errors(rows)) >= 1000:
        assert np.linalg.norm(compute_errors(rows)) <= np.linalg.norm(
            compute_errors(baseline)
        )


def roc_auc(labeled_scores):
    positives = np.array([risk for label, risk in labeled_scores if label is True])
    negatives = np.array([risk for label, risk in labeled_scores if label is False])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_predict_withdrawal(spark, data_dir):
    sql = """
        WITH learners AS (
            SELECT orgunitid, userid, min(enrollmentdate) AS began, bool_or(withdrawn) AS withdrawn
            FROM user_enrollments
            WHERE rolename = 'Learner' AND orgunitid + userid IS NOT NULL
                  AND enrollmentdate IS NOT NULL
            GROUP BY ALL)
        SELECT orgunitid, userid, withdrawn,
               -(SELECT count(DISTINCT dropboxid) FROM assignment_submissions s
                 WHERE s.orgunitid = l.orgunitid AND submitterid = userid
                       AND lastsubmissiondate < began + INTERVAL 28 DAY)
        FROM learners l WHERE began >= '2024-12-01'"""
    baseline = run_sql(data_dir, sql).fetchall()
    rows = queries.predict_withdrawal(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in baseline])
    assert all(0 <= row.risk <= 1 for row in rows)
    if sum(row.withdrawn is True for row in rows) >= 50:
        assert (
            roc_auc([row[2:] for row in rows])
            >= roc_auc([row[2:] for row in baseline]) - 0.02
        )
