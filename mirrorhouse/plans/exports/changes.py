"""Change detection between two export snapshots, before a refresh overwrites the older one.

``archives`` contains both snapshots, identified by ``old_folder`` and ``new_folder``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.fields import lowercase_header, select_fields, header_index
from mirrorhouse.operators.diff import count_rows_by_side
from mirrorhouse.operators.inference import infer_schemas
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.sources.archives import (
    PAIR_KEY,
    fingerprint_files,
    pair_folders,
    unpivot_pairs,
)
from mirrorhouse.sources.records import (
    UnpackedArchives,
    inspect_archives,
    unpack_archives,
)
from mirrorhouse.workspace import stage


def classify_changes(
    archives: DataFrame, old_folder: str, new_folder: str
) -> DataFrame:
    """Classify each archive as added, removed, unchanged, repacked (same CSV bytes) or changed.

    If an added archive has the same MD5 as a removed one, ``renamed_from`` holds the old name.
    """
    checksums = inspect_archives(archives).select(*PAIR_KEY, "folder", "md5", "csv_md5")
    change_kind = (
        F.when(F.isnull("left"), "added")
        .when(F.isnull("right"), "removed")
        .when(F.col("left.md5") == F.col("right.md5"), "unchanged")
        .when(F.col("left.csv_md5") == F.col("right.csv_md5"), "repacked")
        .otherwise("changed")
    )
    hash_cols = F.col("left.md5").alias("old_md5"), F.col("right.md5").alias("new_md5")
    pairs = pair_folders(checksums, old_folder, new_folder, "full")
    changes = stage(
        pairs.select(*PAIR_KEY, *hash_cols, change_kind.alias("change_kind"))
    )

    former_names = (
        changes.filter("change_kind = 'removed'")
        .groupBy("site", F.col("old_md5").alias("new_md5"))
        .agg(F.min("file_name").alias("former_name"))
    )
    renamed_from = F.when(F.col("change_kind") == "added", F.col("former_name"))
    matched = lookup_join(changes, former_names, ["site", "new_md5"], "left")
    return matched.select(*changes.columns, renamed_from.alias("renamed_from"))


def column_changes(archives: DataFrame, old_folder: str, new_folder: str) -> DataFrame:
    """Return added, removed and retyped columns. Names are case-insensitive, as in SQL."""
    unpacked = _unpack_changed(archives, old_folder, new_folder)
    schemas = infer_schemas(unpacked.readable, unpacked.well_formed()).select(
        *PAIR_KEY,
        "folder",
        lowercase_header(F.col("header")).alias("names"),
        "column_types",
    )

    def get_type(side: str) -> Column:
        return F.get(
            f"{side}.column_types",
            header_index(F.col("column_name"), F.col(f"{side}.names")),
        )

    drift = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    return (
        pair_folders(schemas, old_folder, new_folder)
        .withColumn(
            "column_name", F.explode(F.array_union("left.names", "right.names"))
        )
        .withColumns({"old_type": get_type("left"), "new_type": get_type("right")})
        .select(*PAIR_KEY, "column_name", drift.alias("drift"), "old_type", "new_type")
        .filter("drift IS NOT NULL")
    )


def row_changes(archives: DataFrame, old_folder: str, new_folder: str) -> DataFrame:
    """Return raw rows whose occurrence count changed, comparing only columns in both snapshots."""
    unpacked = _unpack_changed(archives, old_folder, new_folder)
    pairs = (
        pair_folders(unpacked.readable, old_folder, new_folder)
        .withColumn("shared", F.array_intersect("right.header", "left.header"))
        .filter(F.size("shared") > 0)
    )
    column_indices = F.transform(
        "shared", lambda name: header_index(name, F.col("side.header"))
    )
    files = unpivot_pairs(pairs).select(
        *PAIR_KEY,
        "is_left",
        "side.file_id",
        "side.block_count",
        column_indices.alias("places"),
    )
    rows = unpacked.well_formed(stage(files)).withColumn(
        "field_values", select_fields(F.col("fields"), F.col("places"))
    )
    changed_rows = count_rows_by_side(rows, [*PAIR_KEY, "field_values"]).filter(
        "left_count != right_count"
    )
    return changed_rows.withColumnsRenamed(
        {"left_count": "old_count", "right_count": "new_count"}
    )


def _unpack_changed(
    archives: DataFrame, old_folder: str, new_folder: str
) -> UnpackedArchives:
    """Unpack only archive pairs whose checksums differ, as hashing is far cheaper than parsing."""
    pairs = pair_folders(fingerprint_files(archives), old_folder, new_folder)
    changed_keys = stage(pairs.filter("left.md5 != right.md5").select(PAIR_KEY))
    return unpack_archives(archives.join(changed_keys, PAIR_KEY, "left_semi"))
