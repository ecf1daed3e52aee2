"""Row numbers, running totals and medians for groups that are too large for one task.

A window function sends an entire group to one task. These operators range-partition the rows
instead, splitting a large group into slices. Only per-slice totals go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import quoted
from mirrorhouse.operators.groups import GROUP_ROWS, find_large_groups
from mirrorhouse.workspace import checkpoint, stage


class SortedRows:
    """A DataFrame sorted by ``group_by`` and then ``order_by``, and checkpointed for reuse."""

    def __init__(
        self, df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ):
        self._columns = [quoted(name) for name in df.columns]
        self._order = [quoted(name) for name in order_by]
        self._group = list(group_by) or ["_whole"]
        self._in_slice = [*self._group, "_slice"]
        sorted_df = df.orderBy(*group_by, *self._order)
        # Range boundaries are sampled, so slices are stable only after checkpointing.
        id_cols = {
            "_slice": F.spark_partition_id(),
            "_position": F.monotonically_increasing_id(),
        }
        self._sliced = checkpoint(
            sorted_df.withColumns({**id_cols, "_whole": F.lit(0)})
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, globally sorted across partitions."""
        return self._sliced.select(self._columns)

    def with_slice(self, name: str) -> DataFrame:
        """Add each row's slice ID without a shuffle. IDs increase with the sort order."""
        return self._sliced.select(*self._columns, F.col("_slice").alias(name))

    def with_running_total(
        self, name: str, weight: Column, total_name: str | None = None
    ) -> DataFrame:
        """Add the running total of ``weight`` and, optionally, the group total as ``total_name``."""
        slice_window = Window.partitionBy(self._in_slice).orderBy(self._order)
        running_sum = F.sum(weight).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        total_cols = [F.col("_total").alias(total_name)] if total_name else []
        return self._sliced.join(self._offsets(weight), self._in_slice).select(
            *self._columns, (F.col("_before") + running_sum).alias(name), *total_cols
        )

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number per group: the position within the slice plus its offset."""
        # Staging gives Spark the size of the offsets table, so the join avoids shuffling the rows
        # unless there are very many groups.
        with_offsets = self._sliced.join(stage(self._offsets(F.lit(1))), self._in_slice)
        row_number = F.col("_before") + F.col("_position") - F.col("_first") + 1
        return with_offsets.select(*self._columns, row_number.alias(name))

    def _offsets(self, weight: Column) -> DataFrame:
        slice_totals = self._sliced.groupBy(self._in_slice).agg(
            F.sum(weight).alias("_sum"), F.min("_position").alias("_first")
        )
        group_window = Window.partitionBy(self._group)
        return slice_totals.select(
            *self._in_slice,
            "_first",
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("_total"),
        )


def exact_medians(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    name: str,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Compute the exact median of ``value`` per group, averaging the middle two for even counts.

    Rows with a null key or value are excluded. Spark's built-in median holds a group's values in
    memory, so groups with more than ``group_rows`` rows use a range-partitioned sort instead.
    """
    keys = list(group_by)
    for column in [*keys, value]:
        df = df.filter(F.col(column).isNotNull())
    if not keys:
        return _sliced_medians(df, keys, value, name)
    large_groups = find_large_groups(df, keys, group_rows)
    small_medians = (
        df.join(large_groups, keys, "left_anti")
        .groupBy(keys)
        .agg(F.median(value).alias(name))
    )
    return small_medians.union(
        _sliced_medians(df.join(large_groups, keys, "left_semi"), keys, value, name)
    )


def _sliced_medians(
    df: DataFrame, group_by: Sequence[str], value: str, name: str
) -> DataFrame:
    counts = df.groupBy(*group_by, value).count()
    cumulative = SortedRows(counts, [value], group_by).with_running_total(
        "upto", F.col("count"), "n"
    )
    middle_values = cumulative.filter(
        "upto >= (n + 1) div 2 AND upto - count <= n div 2"
    )
    return middle_values.groupBy(*group_by).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias(name)
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by``. Nulls sort lowest.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    max_row = F.max(F.struct(*map(quoted, [*order_by, *other_cols]))).alias("_winner")
    latest = df.groupBy(*map(quoted, key)).agg(max_row)
    return latest.select(
        [
            quoted(name) if name in key else f"_winner.{quoted(name)}"
            for name in df.columns
        ]
    )
