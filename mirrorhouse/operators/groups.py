"""Detect skewed groups that are too large to collect in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.workspace import stage

# A set of this many numbers takes a few megabytes of memory.
GROUP_ROWS = 50_000


def find_large_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``keys`` with more than ``max_rows`` rows and how many ``parts`` each needs."""
    num_parts = F.ceil(F.count("*") / max_rows).alias("parts")
    large_groups = stage(df.groupBy(*keys).agg(num_parts).filter("parts > 1"))
    # The result is usually empty; limit(0) tells the optimizer so, letting it skip later joins.
    return large_groups.limit(0) if large_groups.isEmpty() else large_groups
