"""Data quality checks for export issues that load without errors but distort or break reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import sum_where
from mirrorhouse.functions.fields import lowercase_header, header_index
from mirrorhouse.functions.types import (
    TYPE_BITS,
    compatible_type_bits,
    preferred_type_name,
)
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.sources.archives import ARCHIVE_KEY
from mirrorhouse.sources.records import UnpackedArchives
from mirrorhouse.workspace import stage

_ID_COLUMN_KEY = ["site", "folder", "column_name"]


def detect_type_outliers(
    unpacked: UnpackedArchives, min_share: float = 0.9
) -> DataFrame:
    """Find values that force a column to string when at least ``min_share`` match another type.

    ``likely_type`` is the type that matches the most values. Ties follow the loader's precedence.
    """
    mixed_columns = _find_mixed_type_columns(unpacked.well_formed(), min_share)
    column_list = F.collect_list(F.struct("place", "bit")).alias("suspects")
    columns_by_file = mixed_columns.groupBy("file_id").agg(column_list)
    # Re-parse only the files that have a mixed-type column.
    records = unpacked.well_formed(
        stage(unpacked.readable.join(columns_by_file, "file_id"))
    )
    values = records.select("*", F.inline("suspects")).withColumn(
        "value", F.get("fields", "place")
    )
    is_outlier = compatible_type_bits(F.col("value")).bitwiseAND(F.col("bit")) == 0
    return values.filter((F.col("value") != "") & is_outlier).select(
        *ARCHIVE_KEY,
        (F.col("place") + 1).cast("bigint").alias("column_no"),
        F.get("header", "place").alias("column_name"),
        preferred_type_name(F.col("bit")).alias("likely_type"),
        "record_no",
        "value",
    )


def _find_mixed_type_columns(records: DataFrame, min_share: float) -> DataFrame:
    """Return columns where most, but not all, values match a type, with that type's ``bit``."""
    column_key = ["file_id", "place"]
    matches_type = F.col("bits").bitwiseAND(F.col("bit")) != 0
    type_shares = (
        records.select("file_id", F.posexplode("fields").alias("place", "value"))
        .filter(F.col("value") != "")
        .groupBy(*column_key, compatible_type_bits(F.col("value")).alias("bits"))
        .count()
        .withColumn("bit", F.explode(F.lit(list(TYPE_BITS.values()))))
        .groupBy(*column_key, "bit")
        .agg((sum_where(matches_type, "count") / F.sum("count")).alias("share"))
        .withColumn("preference", -F.col("bit"))
    )
    dominant_types = latest_per_key(type_shares, column_key, ["share", "preference"])
    return dominant_types.filter((F.col("share") >= min_share) & (F.col("share") < 1))


def find_duplicate_records(unpacked: UnpackedArchives) -> DataFrame:
    """Find duplicate well-formed records per archive, with counts and first and last positions."""
    grouped = unpacked.well_formed().groupBy(
        *ARCHIVE_KEY, F.col("fields").alias("field_values")
    )
    record_counts = grouped.agg(
        F.count("*").alias("copies"),
        F.min("record_no").alias("first_record_no"),
        F.max("record_no").alias("last_record_no"),
    )
    return record_counts.filter("copies > 1")


def check_referential_integrity(
    unpacked: UnpackedArchives, suffix: str = "id", min_distinct_ratio: float = 0.9
) -> DataFrame:
    """Infer foreign keys between the tables of each export folder and count orphaned references.

    Columns ending in ``suffix`` are matched by name, case-insensitively. A table is a candidate
    parent if at least ``min_distinct_ratio`` of its values are distinct, and the candidate with the
    most IDs is chosen. Every other table with values in that column gets a row counting those
    missing from the parent. If no table qualifies, the parent and orphan counts are null.
    """
    ids = stage(_count_ids(unpacked, suffix))
    column_key = [*_ID_COLUMN_KEY, "file_name"]
    column_stats = ids.groupBy(column_key).agg(
        F.sum("copies").alias("value_count"), F.count("*").alias("id_count")
    )
    # Each window partition holds one row per table that has the column within a folder.
    window = Window.partitionBy(_ID_COLUMN_KEY)
    is_key = F.col("id_count") >= min_distinct_ratio * F.col("value_count")
    parent = F.min(
        F.when(is_key, F.struct(-F.col("id_count"), "value_count", "file_name"))
    )
    window_cols = {
        "parent_file": parent.over(window)["file_name"],
        "tables": F.count("*").over(window),
    }
    column_stats = stage(column_stats.withColumns(window_cols).filter("tables > 1"))

    parent_ids = ids.join(
        column_stats.filter("file_name = parent_file"), column_key, "left_semi"
    )
    orphan_groups = ids.join(parent_ids, [*_ID_COLUMN_KEY, "id"], "left_anti").groupBy(
        column_key
    )
    orphan_counts = orphan_groups.agg(
        F.sum("copies").alias("orphan_values"), F.count("*").alias("orphan_ids")
    )
    children = column_stats.filter("file_name IS DISTINCT FROM parent_file")
    orphan_cols = [
        F.when(F.isnotnull("parent_file"), F.zeroifnull(name)).alias(name)
        for name in ("orphan_values", "orphan_ids")
    ]
    return children.join(orphan_counts, column_key, "left").select(
        *ARCHIVE_KEY,
        "column_name",
        "parent_file",
        "value_count",
        "id_count",
        *orphan_cols,
    )


def _count_ids(unpacked: UnpackedArchives, suffix: str) -> DataFrame:
    """Count each non-empty ``id`` per table and column. Duplicate column names count once."""

    def locate_column(name: Column) -> Column:
        return F.struct(
            name.alias("column_name"), header_index(name, F.col("names")).alias("place")
        )

    id_names = F.filter(F.array_distinct("names"), lambda name: name.endswith(suffix))
    files = unpacked.readable.withColumn(
        "names", lowercase_header(F.col("header"))
    ).select(
        *ARCHIVE_KEY,
        "file_id",
        "block_count",
        F.transform(id_names, locate_column).alias("id_columns"),
    )
    return (
        unpacked.well_formed(stage(files.filter(F.size("id_columns") > 0)))
        .select("*", F.inline("id_columns"))
        .withColumn("id", F.get("fields", "place"))
        .filter(F.col("id") != "")
        .groupBy(*ARCHIVE_KEY, "column_name", "id")
        .agg(F.count("*").alias("copies"))
    )
