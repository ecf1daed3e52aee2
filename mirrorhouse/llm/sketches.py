"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts values in logarithmic bins (Masson, Rim and Lee, "DDSketch", 2019). Its size depends
only on the range of the values. Sketches are merged by summing their counts, so the result does
not depend on how the data was partitioned across tasks, files or days.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per key, as rows of ``bin`` and ``count``.

    Nulls are ignored, and negative values are treated as zero.
    """
    log_bin = F.ceil(F.log(value_col) / math.log(_BIN_GROWTH_FACTOR))
    bin_index = F.when(F.col(value_col) > 0, log_bin).otherwise(_ZERO_BIN).alias("bin")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bin_index).count()


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, for example after a union or to roll up finer groups."""
    return sketches_df.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and each named quantile per key, within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "upto": F.sum("count").over(key_window.orderBy("bin")),
            "n": F.sum("count").over(key_window),
        }
    )
    bin_value = F.pow(F.lit(_BIN_GROWTH_FACTOR), F.col("bin")) * (
        2 / (1 + _BIN_GROWTH_FACTOR)
    )
    quantile_exprs = [
        F.min(F.when(F.col("upto") >= F.col("n") * probability, bin_value)).alias(name)
        for name, probability in quantiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.max("n").alias("n"), *quantile_exprs)
