"""Aggregate submission and post activity by learner, week, day and organizational unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range
from mirrorhouse.operators.clustering import fit_centers, nearest_center
from mirrorhouse.operators.graph import find_ancestors
from mirrorhouse.operators.groups import GROUP_ROWS, find_large_groups
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.workspace import checkpoint

LEARNER_KEY = ["orgunitid", "userid"]
ENGAGEMENT_COUNT_COLUMNS = ["assignment_count", "post_count", "active_days"]


def build_activity_events(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """Union submissions and posts as events with course, user, time, day and assignment/post ID."""
    submission_events = submissions.selectExpr(
        "orgunitid", "submitterid AS userid", "lastsubmissiondate AS time", "dropboxid"
    )
    post_events = posts.selectExpr(
        "orgunitid", "userid", "dateposted AS time", "postid"
    )
    events = submission_events.withColumn("is_post", F.lit(False)).unionByName(
        post_events.withColumn("is_post", F.lit(True)), allowMissingColumns=True
    )
    return events.withColumn("day", F.col("time").cast("date"))


def compute_engagement(
    enrollments: DataFrame,
    submissions: DataFrame,
    posts: DataFrame,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Compute engagement metrics per learner and course, including inactive learners.

    Each learner's active days and assignments are collected into sets, bounded by the date range
    and course size. Posts are unbounded, so they are counted as distinct rows instead, as are the
    assignments of any course with more than ``group_rows`` assignments.
    """
    learners = (
        enrollments.filter("rolename = 'Learner'")
        .select(LEARNER_KEY)
        .dropna()
        .distinct()
    )
    assignments = submissions.select("orgunitid", "dropboxid").distinct()
    large_courses = find_large_groups(assignments, ["orgunitid"], group_rows)

    events = (
        build_activity_events(submissions, posts)
        .dropna(subset=LEARNER_KEY)
        .join(large_courses, "orgunitid", "left")
    )
    small_course_assignment_id = F.when(F.col("parts").isNull(), F.col("dropboxid"))
    bounded_stats = events.groupBy(LEARNER_KEY).agg(
        F.size(F.collect_set(small_course_assignment_id)).alias("gathered"),
        F.sort_array(F.collect_set("day")).alias("days"),
        F.max("time").alias("last_active"),
    )
    unbounded_events = build_activity_events(
        submissions.join(large_courses, "orgunitid", "left_semi"), posts
    )
    distinct_events = (
        unbounded_events.dropna(subset=LEARNER_KEY)
        .select(*LEARNER_KEY, "dropboxid", "postid")
        .distinct()
    )
    unbounded_counts = distinct_events.groupBy(LEARNER_KEY).agg(
        F.count("dropboxid").alias("counted"), F.count("postid").alias("post_count")
    )

    gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    learner_stats = learners.join(bounded_stats, LEARNER_KEY, "left").join(
        unbounded_counts, LEARNER_KEY, "left"
    )
    return learner_stats.select(
        *LEARNER_KEY,
        (F.col("gathered") + F.zeroifnull("counted")).alias("assignment_count"),
        "post_count",
        F.array_size("days").cast("bigint").alias("active_days"),
        "last_active",
        F.array_max(gaps).cast("bigint").alias("longest_gap_days"),
    ).fillna(0, ENGAGEMENT_COUNT_COLUMNS)


def cluster_by_engagement(learners: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster ``compute_engagement`` records using k-means on log-transformed counts.

    Segment 0 is the least active.
    """
    features = {f"log_{column}": F.log1p(column) for column in ENGAGEMENT_COUNT_COLUMNS}
    points = checkpoint(
        learners.select(*LEARNER_KEY, *ENGAGEMENT_COUNT_COLUMNS)
    ).withColumns(features)
    centers = fit_centers(points, list(features), num_segments)
    return points.withColumn("segment", nearest_center(list(features), centers)).drop(
        *features
    )


def aggregate_weekly_activity(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """Count submissions, posts and active users per course and week.

    Includes the week-over-week change in active users. Exact duplicate rows count once.
    """
    # Post bodies are only needed for deduplication, so hash them to reduce shuffle size.
    distinct_posts = posts.withColumn("body", F.unhex(F.sha2("body", 256))).distinct()
    events = build_activity_events(submissions.distinct(), distinct_posts).dropna(
        subset=["orgunitid", "time"]
    )
    weekly_counts = events.groupBy(
        "orgunitid", F.trunc("day", "week").alias("week_start")
    ).agg(
        F.count_if(~F.col("is_post")).alias("submission_count"),
        F.count_if("is_post").alias("post_count"),
        F.count_distinct("userid").alias("active_users"),
    )
    course_window = Window.partitionBy("orgunitid").orderBy(F.unix_date("week_start"))
    previous_week_users = F.max("active_users").over(course_window.rangeBetween(-7, -7))
    return weekly_counts.withColumn(
        "user_change", F.col("active_users") - F.zeroifnull(previous_week_users)
    )


def estimate_active_users(
    submissions: DataFrame, posts: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate active users per day and over a trailing window of ``window_days``.

    Each day gets one HyperLogLog sketch (standard error 0.8%); windows merge sketches, not rows.
    """
    events = build_activity_events(submissions, posts).dropna(subset=["userid", "time"])
    daily_sketches = events.groupBy("day").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("userid", 14).alias("users")
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", explode_range(F.lit(window_days))
    )
    is_last_day = F.col("age") == 0
    rolling_counts = exploded_sketches.groupBy(
        F.date_add("day", "age").alias("activity_date")
    ).agg(
        F.max(F.when(is_last_day, F.col("rows"))).alias("activity_count"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("users"))).alias("daily_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("rolling_users"),
    )
    return rolling_counts.filter("activity_count IS NOT NULL")


def roll_up_units(
    units: DataFrame, submissions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Count the units, submissions and posts in each unit's subtree, without double counting."""
    unit_ids = units.select("orgunitid").dropna().distinct()
    facts_by_metric = {"submission_count": submissions, "post_count": posts}
    direct_counts = unit_ids
    for metric, facts in facts_by_metric.items():
        metric_counts = facts.groupBy("orgunitid").agg(F.count("*").alias(metric))
        direct_counts = direct_counts.join(metric_counts, "orgunitid", "left")
    direct_counts = direct_counts.fillna(0, list(facts_by_metric)).withColumnRenamed(
        "orgunitid", "node"
    )

    ancestors = find_ancestors(
        units.selectExpr("orgunitid AS node", "parentorgunitid AS parent")
    )
    descendant_counts = lookup_join(ancestors, direct_counts, "node")
    subtree_members = direct_counts.withColumn("ancestor", F.col("node")).unionByName(
        descendant_counts
    )
    subtree_totals = subtree_members.groupBy(F.col("ancestor").alias("orgunitid")).agg(
        F.count("*").alias("unit_count"),
        *(F.sum(metric).alias(metric) for metric in facts_by_metric),
    )
    # A parent ID missing from units is always a root, so it is safe to filter out at the end.
    return subtree_totals.join(unit_ids, "orgunitid", "left_semi")
