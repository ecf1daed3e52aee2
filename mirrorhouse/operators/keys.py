"""Discover the minimal unique keys of many tables at once.

The search is level-wise, adding one column at a time and considering only column sets whose subsets
are all non-unique. Each candidate goes through three checks, from cheapest to most expensive, and
is rejected at the first failure:

1. Cardinality pruning: a set whose largest duplicate group has ``g`` rows can't become a key by
   adding a column with fewer than ``g`` distinct values. This requires no data scan.
2. Per-shard uniqueness: each file is hash-partitioned into shards, and a duplicate within any shard
   rejects the candidate. This shuffles each row once rather than once per candidate.
3. Global uniqueness: for multi-shard files, the remaining candidates are checked across all shards.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import checkpoint

_FILE_KEY = ["file_id", "shards"]
_COLUMN_SET_KEY = [*_FILE_KEY, "places"]
_SHARD_KEY = [*_FILE_KEY, "shard"]


def find_minimal_keys(records: DataFrame, max_width: int = 3) -> DataFrame:
    """Find the minimal column sets that uniquely identify each file's distinct ``fields``.

    ``records`` must also have a ``shards`` column with each file's shard count. Returns
    ``file_id``, ``places`` (sorted, zero-based column positions) and ``distinct_rows``. A file with
    fewer than two distinct records has no keys.
    """
    compact_records = records.select(
        *_FILE_KEY, F.transform("fields", _hash_if_long).alias("fields")
    )
    shard = F.pmod(F.xxhash64("fields"), "shards").cast("int")
    rows = checkpoint(compact_records.distinct().withColumn("shard", shard))

    file_widths = rows.select(*_FILE_KEY, F.size("fields").alias("width")).distinct()
    initial_candidates = file_widths.withColumn(
        "place", explode_range(F.col("width"))
    ).select(
        *_FILE_KEY, F.array("place").alias("places"), F.lit(1).alias("largest_group")
    )
    levels = [_evaluate_candidates(rows, initial_candidates, width=1)]
    columns = levels[0].filter("largest_group > 1 AND groups > 1")
    columns = columns.selectExpr(
        "file_id", "places[0] AS place", "groups AS column_values"
    )
    for width in range(2, max_width + 1):
        levels.append(
            _evaluate_candidates(
                rows, _expand_candidates(levels[-1], columns, width), width
            )
        )

    keys = reduce(DataFrame.unionByName, levels).filter(
        "largest_group = 1 AND groups > 1"
    )
    return keys.select("file_id", "places", F.col("groups").alias("distinct_rows"))


def _hash_if_long(value: Column) -> Column:
    """Replace long values with their 64-digit SHA-256 digest to speed up repeated comparisons."""
    return F.when(F.octet_length(value) < 64, value).otherwise(F.sha2(value, 256))


def _expand_candidates(
    column_sets: DataFrame, columns: DataFrame, width: int
) -> DataFrame:
    """Generate ``width``-column sets with no unique subset, and a ``largest_group`` lower bound."""
    expanded_positions = F.sort_array(F.array_append("places", F.col("place")))
    lower_bound = F.ceil(F.col("largest_group") / F.col("column_values"))
    return (
        column_sets.filter("largest_group > 1")
        .join(columns, "file_id")
        .filter(~F.array_contains("places", F.col("place")))
        .groupBy(*_FILE_KEY, expanded_positions.alias("places"))
        .agg(
            F.count("*").alias("failed_subsets"),
            F.max(lower_bound).alias("largest_group"),
        )
        .filter(F.col("failed_subsets") == width)
        .drop("failed_subsets")
    )


def _evaluate_candidates(
    rows: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute a lower bound on each candidate's ``largest_group``, which is 1 iff it is a key.

    ``groups`` is an upper bound on the candidate's distinct count, and is exact for a key.
    """
    candidate_rows = _join_rows_to_sets(rows, candidates.filter("largest_group = 1"))
    pruned = candidates.filter("largest_group > 1")
    shard_stats = _compute_group_stats(candidate_rows, width, "shard")
    evaluated = checkpoint(shard_stats.unionByName(pruned, allowMissingColumns=True))

    needs_global_check = (F.col("largest_group") == 1) & (F.col("shards") > 1)
    if evaluated.filter(needs_global_check).isEmpty():
        return evaluated
    cross_shard_rows = _join_rows_to_sets(rows, evaluated.filter(needs_global_check))
    return evaluated.filter(~needs_global_check).unionByName(
        checkpoint(_compute_group_stats(cross_shard_rows, width))
    )


def _join_rows_to_sets(rows: DataFrame, column_sets: DataFrame) -> DataFrame:
    """Join each row to every candidate column set of its file, on the shard key."""
    sharded_rows = rows.repartition(get_parallelism(rows.sparkSession), *_SHARD_KEY)
    sets_per_shard = column_sets.select(
        *_COLUMN_SET_KEY, explode_range(F.col("shards")).alias("shard")
    )
    # The join fans out, so keep the rows partitioned even when they are small enough to broadcast.
    return sharded_rows.hint("merge").join(sets_per_shard, _SHARD_KEY)


def _compute_group_stats(
    rows_by_set: DataFrame, width: int, *extra_keys: str
) -> DataFrame:
    """Group rows by each column set and return the ``groups`` count and ``largest_group`` size."""
    values = [
        F.col("fields")[F.col("places")[i]].alias(f"value_{i}") for i in range(width)
    ]
    group_counts = rows_by_set.groupBy(*_COLUMN_SET_KEY, *extra_keys, *values).count()
    return group_counts.groupBy(_COLUMN_SET_KEY).agg(
        F.count("*").alias("groups"), F.max("count").alias("largest_group")
    )
