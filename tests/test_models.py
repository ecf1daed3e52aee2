"""Test that models avoid data leakage and recover masked values."""

from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mirrorhouse.plans.learning.predictions import predict_scores, predict_withdrawals
from mirrorhouse.plans.reconcile.linkage import _learn_rules, link_keyless_rows
from mirrorhouse.plans.reconcile.tables import TextExports
from mirrorhouse.sources.tables import POST_COLUMNS, POST_HTML_COLUMNS, read_tables
from tests.support.folders import require_sample_folder


@pytest.fixture
def read(spark):
    return lambda *table_names: read_tables(
        spark, require_sample_folder("sf0.01"), *table_names
    )


def last_column_by_key(df) -> dict:
    return {row[:-2]: row[-1] for row in df.collect()}


def test_score_predictions_have_no_target_leakage(read):
    submissions, summary = read("assignment_submissions", "assignment_summary")
    masked_score = F.expr("if(lastsubmissiondate < '2025-03-01', score, 0)")
    masked_df = submissions.withColumn("score", masked_score)
    baseline, perturbed = (
        predict_scores(df, summary, date(2025, 3, 1)) for df in (submissions, masked_df)
    )
    assert last_column_by_key(perturbed.rows) == pytest.approx(
        last_column_by_key(baseline.rows)
    )
    assert baseline.metrics.first().rmse < perturbed.metrics.first().rmse


def test_withdrawal_predictions_ignore_holdout_labels_and_future_activity(read):
    table_names = (
        "user_enrollments",
        "assignment_submissions",
        "discussion_posts",
        "assignment_summary",
    )
    enrollments, submissions, posts, summary = read(*table_names)
    split_date = date(2024, 12, 1)
    start_dates = enrollments.filter("rolename = 'Learner'").groupBy(
        "orgunitid", "userid"
    )
    start_dates = start_dates.agg(F.min("enrollmentdate").alias("start"))
    flipped_enrollments = enrollments.join(
        start_dates, ["orgunitid", "userid"]
    ).withColumn("withdrawn", F.expr(f"withdrawn = (start < '{split_date}')"))
    join_keys = ["orgunitid", "submitterid"]
    early_submissions = submissions.join(
        start_dates.toDF(*join_keys, "start"), join_keys
    )
    early_submissions = early_submissions.filter(
        "lastsubmissiondate < start + INTERVAL 28 DAYS"
    )

    baseline = predict_withdrawals(enrollments, submissions, posts, summary, split_date)
    perturbed = predict_withdrawals(
        flipped_enrollments, early_submissions, posts, summary, split_date
    )
    assert last_column_by_key(perturbed.rows) == pytest.approx(
        last_column_by_key(baseline.rows)
    )
    assert (
        baseline.metrics.first().roc_auc + perturbed.metrics.first().roc_auc
        == pytest.approx(1)
    )


def test_models_predict_defaults_without_training_data(read):
    table_names = (
        "user_enrollments",
        "assignment_submissions",
        "discussion_posts",
        "assignment_summary",
    )
    enrollments, submissions, posts, summary = read(*table_names)
    risks = predict_withdrawals(
        enrollments, submissions, posts, summary, date(1990, 1, 1)
    ).rows
    assert set(last_column_by_key(risks).values()) == {0.5}
    scores = predict_scores(submissions, summary, date(1990, 1, 1)).rows
    assert set(last_column_by_key(scores).values()) == {0.0}


def test_record_linkage_recovers_masked_post_ids(read):
    edw_df, dhub_df = read("edw_posts", "dhub_posts")
    is_masked = F.expr("row_no % 5 = 0 AND postid RLIKE '^[0-9]+$'")
    ground_truth = dict(edw_df.filter(is_masked).select("row_no", "postid").collect())
    recoverable_ids = set(ground_truth.values()) & {
        row.postid for row in dhub_df.select("postid").collect()
    }
    masked_df = edw_df.withColumn("postid", F.when(~is_masked, F.col("postid")))

    links = link_keyless_rows(
        TextExports(masked_df, dhub_df, POST_COLUMNS, POST_HTML_COLUMNS), "postid"
    )
    links = links.filter("source = 'from_EDW' AND status = 'linked'")
    linked_ids = dict(links.select("row_no", "postid").collect())
    is_correct = [
        linked_ids[row_no] == postid
        for row_no, postid in ground_truth.items()
        if row_no in linked_ids
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(is_correct) >= 0.97 * sum(
        postid in recoverable_ids for postid in ground_truth.values()
    )


def test_learns_rules_from_observed_agreement_patterns_in_wide_table(spark):
    patterns = [
        *combinations(range(12), 8),
        *combinations(range(12), 2),
        *combinations(range(12), 2),
    ]
    rows = [
        (
            is_left,
            key,
            str(key),
            [int(is_left or column_index in pattern) for column_index in range(12)],
        )
        for key, pattern in enumerate(patterns)
        for is_left in (True, False)
    ]
    df = spark.createDataFrame(rows, ["is_left", "row_no", "key", "hashes"])
    assert _learn_rules(df, 12)[13:] == list(combinations(range(12), 8))
