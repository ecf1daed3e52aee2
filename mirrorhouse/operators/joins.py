"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range
from mirrorhouse.operators.diff import count_rows_by_side, union_sides
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import stage

_ANY_PARTITION_COUNT = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle, but an aggregate already partitioned by the key is not reshuffled. The ``coalesce``
    moves no data but hides that partitioning, forcing a shuffle of the small side so that the skew
    join optimization can apply.
    """
    join_keys = on if isinstance(on, str) else list(on)
    return df.join(lookup.coalesce(_ANY_PARTITION_COUNT), join_keys, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 1000
) -> DataFrame:
    """Run a salted many-to-many inner join with up to about ``tile_rows ** 2`` rows per key per task.

    Adaptive query execution detects skew by input size, so it misses keys with a large output. Each
    key is salted into as many tiles as its row counts require; rare keys are not replicated.
    """
    join_keys = list(on)
    key_counts = count_rows_by_side(union_sides(left, right, join_keys), join_keys)
    tile_counts = [
        F.ceil(F.col(f"{side}_count") / tile_rows).alias(f"{side}_tiles")
        for side in ("left", "right")
    ]
    tiles_per_key = stage(
        key_counts.filter("left_count > 0 AND right_count > 0").select(
            *join_keys, *tile_counts
        )
    )
    salted_keys = [*join_keys, "left_tile", "right_tile"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.join(tiles_per_key, join_keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{side}_tiles").alias(f"{side}_tile"),
            explode_range(F.col(f"{other_side}_tiles")).alias(f"{other_side}_tile"),
        )
        return salted.repartition(get_parallelism(df.sparkSession), *salted_keys)

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return joined.drop("left_tile", "right_tile")
