"""Schema inference and column profiling for many CSV files at once, without sampling.

``files`` has ``file_id`` and ``header`` columns; ``records`` has ``file_id`` and ``fields``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import quoted, sum_where
from mirrorhouse.functions.times import parse_time
from mirrorhouse.functions.types import compatible_type_bits, preferred_type_name

_COLUMN_KEY = ["file_id", "place"]


def _explode_cells(records: DataFrame) -> DataFrame:
    return records.select("file_id", F.posexplode("fields").alias("place", "value"))


def _infer_column_types(records: DataFrame) -> DataFrame:
    """Return ``column_type`` and ``value_count`` for each column with non-empty values."""
    common_type_bits = F.bit_and(compatible_type_bits(F.col("value")))
    return (
        _explode_cells(records)
        .filter(F.col("value") != "")
        .groupBy(_COLUMN_KEY)
        .agg(common_type_bits.alias("bits"), F.count("*").alias("value_count"))
        .select(
            *_COLUMN_KEY,
            preferred_type_name(F.col("bits")).alias("column_type"),
            "value_count",
        )
    )


def _header_columns(files: DataFrame) -> DataFrame:
    columns = files.select("*", F.posexplode("header").alias("place", "name"))
    metadata = {
        "column_no": (F.col("place") + 1).cast("bigint"),
        "column_name": F.col("name"),
    }
    return columns.withColumns(metadata).drop("header", "name")


def infer_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``column_no``, ``column_name``, type and ``value_count`` for each file and column."""
    typed_columns = _header_columns(files).join(
        _infer_column_types(records), _COLUMN_KEY, "left"
    )
    return typed_columns.fillna({"column_type": "string", "value_count": 0}).drop(
        "place"
    )


def infer_schemas(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``column_types`` and ``value_counts`` arrays to ``files``, in header order."""
    column_entry = F.struct("place", F.struct("column_type", "value_count"))
    stats_by_position = F.map_from_entries(F.collect_list(column_entry)).alias(
        "verdicts"
    )
    file_schemas = (
        _infer_column_types(records).groupBy("file_id").agg(stats_by_position)
    )

    def extract_in_header_order(field: str, default: str | int) -> Column:
        return F.transform(
            "header",
            lambda _, index: F.coalesce(
                F.col("verdicts")[index][field], F.lit(default)
            ),
        )

    return files.join(file_schemas, "file_id", "left").select(
        *files.columns,
        extract_in_header_order("column_type", "string").alias("column_types"),
        extract_in_header_order("value_count", 0).alias("value_counts"),
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string table to its inferred type; empty strings become null."""
    values = {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in df.columns}
    type_aggs = [
        preferred_type_name(
            F.bit_and(F.when(value.isNotNull(), compatible_type_bits(value)))
        )
        for value in values.values()
    ]
    return df.select(
        [
            (parse_time(value) if dtype == "timestamp" else value.cast(dtype)).alias(
                name
            )
            for (name, value), dtype in zip(values.items(), df.agg(*type_aggs).first())
        ]
    )


def profile_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return exact counts, maximum length and most frequent value for each file and column."""
    frequencies = _explode_cells(records).groupBy(*_COLUMN_KEY, "value").count()
    is_empty = F.col("value") == ""
    frequency_sort_key = F.struct(-F.col("count"), "value", "count")
    profiles = frequencies.groupBy(_COLUMN_KEY).agg(
        F.sum("count").alias("row_count"),
        sum_where(is_empty, "count").alias("null_count"),
        F.count_if(~is_empty).alias("distinct_count"),
        F.max(F.when(~is_empty, F.length("value"))).cast("bigint").alias("max_length"),
        F.min(F.when(~is_empty, frequency_sort_key)).alias("top"),
    )
    return (
        _header_columns(files)
        .join(profiles, _COLUMN_KEY, "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumns({"top_value": F.col("top.value"), "top_count": F.col("top.count")})
        .drop("place", "top")
    )
