"""Topic summaries, reply trees and connected components of the user reply graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings
from mirrorhouse.operators.graph import connected_components, find_roots
from mirrorhouse.operators.joins import lookup_join

_TOPIC_KEY = ["orgunitid", "topicid"]


def summarize_topics(topics: DataFrame, posts: DataFrame) -> DataFrame:
    """Summarize each topic's posts, replies, authors, unanswered threads and time span."""
    parent_ids = posts.select(F.col("parentpostid").alias("postid")).distinct()
    answered_posts = parent_ids.withColumn("answered", F.lit(True))
    is_unanswered = ~F.col("isreply") & F.isnull("answered")
    ids_by_metric = {
        "post_count": F.col("postid"),
        "reply_count": F.when(F.col("isreply"), F.col("postid")),
        "author_count": F.col("userid"),
        "unanswered_count": F.when(is_unanswered, F.col("postid")),
    }
    flagged_posts = lookup_join(
        posts.filter("postid IS NOT NULL"), answered_posts, "postid", "left"
    )
    totals = flagged_posts.groupBy(_TOPIC_KEY).agg(
        *(
            F.count_distinct(id_col).alias(metric)
            for metric, id_col in ids_by_metric.items()
        ),
        F.min("dateposted").alias("first_posted"),
        F.max("dateposted").alias("last_posted"),
    )
    distinct_topics = topics.select(_TOPIC_KEY).dropna().distinct()
    return distinct_topics.join(totals, _TOPIC_KEY, "left").fillna(
        0, list(ids_by_metric)
    )


def find_thread_roots(posts: DataFrame) -> DataFrame:
    """Find each post's thread root and depth, using the lowest parent ID if it has several."""
    nodes = posts.filter("postid IS NOT NULL").groupBy(F.col("postid").alias("node"))
    roots = find_roots(nodes.agg(F.min("parentpostid").alias("parent")))
    return roots.withColumnsRenamed({"node": "postid", "root": "root_postid"})


def find_reply_components(posts: DataFrame) -> DataFrame:
    """Find each author's reply graph component per course, labeled with its lowest user ID."""
    author_key = ["orgunitid", "userid"]
    component_key = ["orgunitid", "group_id"]
    valid_posts = posts.dropna(subset=[*author_key, "postid"])
    members = connected_components(_build_reply_edges(valid_posts)).toDF(
        *author_key, "group_id"
    )
    # Add 1 for the user whose ID labels the component, who has no row in members.
    component_sizes = members.groupBy(component_key).agg(
        (F.count("*") + 1).alias("group_size")
    )
    authors = (
        valid_posts.select(author_key).distinct().join(members, author_key, "left")
    )
    labeled_authors = authors.withColumn("group_id", F.coalesce("group_id", "userid"))
    authors_with_sizes = lookup_join(
        labeled_authors, component_sizes, component_key, "left"
    ).fillna({"group_size": 1})
    return authors_with_sizes.select(*author_key, "group_id", "group_size")


def _build_reply_edges(posts: DataFrame) -> DataFrame:
    """Build user-to-user edges, with a separate graph per course.

    For each post with replies, its authors and repliers are all linked to one hub user. This
    preserves connectivity without creating an edge for every pair.
    """
    post_key = ["orgunitid", "postid"]
    roles = explode_mappings(
        {"postid": F.col("postid"), "wrote": F.lit(True)},
        {"postid": F.col("parentpostid"), "wrote": F.lit(False)},
    )
    participants = posts.select("orgunitid", "userid", roles).dropna()
    has_both_roles = F.bool_or("wrote") & ~F.bool_and("wrote")
    hubs = participants.groupBy(post_key).agg(
        F.when(has_both_roles, F.min("userid")).alias("hub")
    )
    edges = lookup_join(participants, hubs.dropna(), post_key)
    return edges.select("orgunitid", "userid", "hub").toDF("graph", "a", "b")
