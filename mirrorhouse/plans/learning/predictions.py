"""Score and withdrawal prediction models using a time-based train/test split."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import finite_or_null
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.plans.learning.activity import LEARNER_KEY, build_activity_events
from mirrorhouse.plans.learning.grades import (
    LEARNER_ASSIGNMENT_KEY,
    get_latest_due_dates,
    get_latest_attempts,
    with_percent_scores,
)
from mirrorhouse.workspace import stage

OBSERVATION_WINDOW_DAYS = 28

# Grouping keys for the effects added to the global mean, in fitting order. Assignment effects are
# fitted first so that learners aren't penalized for having harder assignments.
SCORE_EFFECT_KEYS = (("orgunitid", "dropboxid"), ("submitterid",))


class PredictionResult(NamedTuple):
    """Predictions (``rows``) and a single row of evaluation ``metrics`` against known outcomes."""

    rows: DataFrame
    metrics: DataFrame


def predict_scores(
    submissions: DataFrame, summary: DataFrame, split_date: date
) -> PredictionResult:
    """Predict the percentage score of every latest attempt made on or after ``split_date``.

    The model adds per-assignment and per-learner effects to the global mean. Effects are stored
    as DataFrames and never collected to the driver, so the model scales with the data.
    """
    latest_attempts = get_latest_attempts(
        submissions.filter("lastsubmissiondate IS NOT NULL")
    )
    scores = with_percent_scores(latest_attempts, summary).select(
        *LEARNER_ASSIGNMENT_KEY,
        F.col("percent").alias("actual_percent"),
        _is_before("lastsubmissiondate", split_date).alias("is_past"),
    )
    target = F.when(F.col("is_past"), finite_or_null(F.col("actual_percent")))
    scores = stage(scores).withColumn("target", target)

    [global_mean] = scores.agg(finite_or_null(F.avg("target"))).first()
    scores = scores.withColumn("predicted_percent", F.lit(global_mean or 0.0))
    for group_key in SCORE_EFFECT_KEYS:
        scores = _add_group_effect(scores, group_key)

    predictions = scores.filter("NOT is_past").select(
        *LEARNER_ASSIGNMENT_KEY, "actual_percent", "predicted_percent"
    )
    error = F.col("predicted_percent") - F.col("actual_percent")
    metrics = F.count(error).alias("graded_rows"), F.sqrt(F.avg(error**2)).alias("rmse")
    return PredictionResult(predictions, predictions.agg(*metrics))


def _is_before(timestamp_col: str, split_date: date) -> Column:
    return F.col(timestamp_col).cast("date") < F.lit(split_date.isoformat()).cast(
        "date"
    )


def _add_group_effect(scores: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Add each group's mean residual to its predictions, with shrinkage from one-way ANOVA."""
    residual = F.col("target") - F.col("predicted_percent")
    training_set = scores.filter("target IS NOT NULL")
    moments = training_set.groupBy(*group_key).agg(
        F.count("*").cast("double").alias("n"),
        F.avg(residual).alias("mean"),
        F.var_pop(residual).alias("spread"),
    )
    group_stats = stage(moments)
    within_variance, between_variance = _estimate_variance_components(group_stats)
    if between_variance is None or between_variance <= 0:
        return scores
    shrunk_effect = (
        F.col("mean") * F.col("n") / (F.col("n") + within_variance / between_variance)
    )
    joined = scores.join(
        group_stats.select(*group_key, shrunk_effect.alias("effect")),
        list(group_key),
        "left",
    )
    adjusted_prediction = F.col("predicted_percent") + F.zeroifnull("effect")
    return joined.withColumn("predicted_percent", adjusted_prediction).drop("effect")


def _estimate_variance_components(
    group_stats: DataFrame,
) -> tuple[float | None, float | None]:
    """Estimate the within-group and between-group variances; each is None if not estimable."""
    n = F.col("n")
    mean = F.col("mean")
    group_count = F.count("*")
    total_count = F.sum(n)
    within_variance = F.try_divide(
        F.sum(n * F.col("spread")), total_count - group_count
    )
    between_sum_squares = F.sum(n * mean**2) - F.sum(n * mean) ** 2 / total_count
    between_variance = F.try_divide(
        between_sum_squares - (group_count - 1) * within_variance,
        total_count - F.sum(n**2) / total_count,
    )
    return tuple(
        group_stats.agg(
            finite_or_null(within_variance), finite_or_null(between_variance)
        ).first()
    )


def predict_withdrawals(
    enrollments: DataFrame,
    submissions: DataFrame,
    posts: DataFrame,
    summary: DataFrame,
    split_date: date,
) -> PredictionResult:
    """Predict the withdrawal ``risk`` of every learner who enrolled on or after ``split_date``.

    Uses logistic regression on only the first ``OBSERVATION_WINDOW_DAYS`` days of each enrollment.
    """
    learners = _build_early_activity_features(enrollments, submissions, posts, summary)
    learners = stage(
        learners.withColumn("is_past", _is_before("start", split_date))
    ).withColumns(
        {
            "label": F.col("withdrawn").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    withdrawal_rates = dict(learners.groupBy("is_past").avg("label").dropna().collect())
    training_rate = withdrawal_rates.get(True)
    test_rate = withdrawal_rates.get(False)

    test_set = learners.filter("NOT is_past")
    if _has_both_labels(training_rate):
        training_set = learners.filter("is_past AND label IS NOT NULL")
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_set)
        predictions = model.transform(test_set).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        predictions = test_set.withColumn(
            "risk", F.lit(0.5 if training_rate is None else training_rate)
        )

    labeled_predictions = predictions.filter("label IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = (
        evaluator.evaluate(labeled_predictions) if _has_both_labels(test_rate) else None
    )
    metrics = F.count("*").alias("labelled_rows"), F.lit(auc).cast("double").alias(
        "roc_auc"
    )
    return PredictionResult(
        predictions.select(*LEARNER_KEY, "withdrawn", "risk"),
        labeled_predictions.agg(*metrics),
    )


def _has_both_labels(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _build_early_activity_features(
    enrollments: DataFrame, submissions: DataFrame, posts: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return each learner's enrollment ``start``, ``withdrawn`` label and activity ``features``."""
    learners = (
        enrollments.filter("rolename = 'Learner'")
        .dropna(subset=[*LEARNER_KEY, "enrollmentdate"])
        .groupBy(LEARNER_KEY)
        .agg(
            F.min("enrollmentdate").alias("start"),
            F.bool_or("withdrawn").alias("withdrawn"),
        )
        .withColumn(
            "cutoff",
            F.col("start") + F.make_dt_interval(F.lit(OBSERVATION_WINDOW_DAYS)),
        )
    )
    early_events = lookup_join(
        build_activity_events(submissions, posts), learners, LEARNER_KEY
    ).filter("time < cutoff")
    activity_stats = early_events.groupBy(LEARNER_KEY).agg(
        F.count_distinct("dropboxid").alias("submitted"),
        F.count("postid").alias("posted"),
        F.max("day").alias("last_day"),
    )
    cutoff_day = F.col("cutoff").cast("date")
    daily_due_counts = F.filter("calendar", lambda entry: entry["day"] < cutoff_day)[
        "count"
    ]
    total_due = F.aggregate(
        daily_due_counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    features = F.array(
        F.log1p("submitted"),
        F.log1p(F.greatest(total_due - F.col("submitted"), F.lit(0))),
        F.log1p("posted"),
        F.least(F.datediff(cutoff_day, "last_day"), F.lit(OBSERVATION_WINDOW_DAYS)),
    )
    learner_activity = learners.join(activity_stats, LEARNER_KEY, "left").fillna(
        0, ["submitted", "posted"]
    )
    feature_inputs = lookup_join(
        learner_activity, _build_due_date_calendars(summary), "orgunitid", "left"
    )
    return feature_inputs.select(
        *LEARNER_KEY, "start", "withdrawn", features.alias("features")
    )


def _build_due_date_calendars(summary: DataFrame) -> DataFrame:
    """Build a ``calendar`` array per course with the ``count`` of assignments due each ``day``."""
    grouped_by_day = get_latest_due_dates(summary).groupBy(
        "orgunitid", F.col("duedate").cast("date").alias("day")
    )
    entries = F.collect_list(F.struct("day", "count")).alias("calendar")
    return grouped_by_day.count().groupBy("orgunitid").agg(entries)
