"""Queries that inspect ``export_files`` and ``csv_lines`` without loading a mirror."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.functions.fields import empty_as_null, select_fields
from mirrorhouse.operators.inference import infer_columns, profile_columns
from mirrorhouse.operators.keys import find_minimal_keys
from mirrorhouse.plans.exports import (
    changes,
    dialects,
    inventory,
    quality,
    rows,
    unpack,
)
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.archives import PAIR_KEY
from mirrorhouse.sources.lines import count_line_records, parse_lines
from mirrorhouse.sources.records import unpack_archives
from mirrorhouse.sources.tables import (
    CURRENT,
    PREVIOUS,
    WAREHOUSE,
    read_archives,
    read_table,
)
from mirrorhouse.workspace import stage


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's size, MD5 and table name, and whether that name is valid for loading.

    Corrupt archives are included. ``name_ok`` is false if the table name is empty or collides with
    that of another archive in the same folder.
    """
    return inventory.build_inventory(read_archives(spark, data_dir))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members and flag the one that is loaded, to reveal ignored CSVs.

    Returns one row per ZIP directory entry, with its declared size. No data is unpacked.
    """
    return inventory.list_members(read_archives(spark, data_dir))


def count_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV records in each archive without loading any table.

    Covers all ``.csv`` members, excluding one header each. Blank and malformed lines are counted;
    newlines inside quotes are not. The count is null if the archive is corrupt or has no CSV.
    """
    return inventory.count_records(read_archives(spark, data_dir))


def row_count_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile three row counts per archive to reveal records dropped during loading.

    ``counted_records`` is based on line endings, ``loaded_rows`` excludes malformed records, and
    ``compared_rows`` includes records with too few fields but is null if any has too many.
    """
    return inventory.compare_row_counts(read_archives(spark, data_dir))


def unpack_all_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every CSV into one flat folder per site and export, and list the output files.

    On a name collision, the archive that sorts last takes precedence. Each row gives an output
    file's source member, size and MD5. Corrupt archives produce no output. Names that exceed the
    file system limit are shortened and exported as ``shortened_names``.
    """
    run = Run.start(spark, "unpacked")
    output_files = unpack.unpack_flat(read_archives(spark, data_dir), run.folder)
    if not (shortened := output_files.filter("saved_as != csv_name")).isEmpty():
        run.export(shortened, "shortened_names")
    return output_files.drop("saved_as")


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current export as the loader does: well-formed records, with empty fields as null.

    ``record_no`` is numbered from the header onward, so dropped records leave gaps.
    """
    return rows.get_valid_records(
        unpack_archives(read_archives(spark, data_dir, CURRENT))
    ).drop("folder")


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that a load would silently drop to a quarantine table, and return the table.

    Has one row per record that is 'short' or 'overlong' for its header, with its raw fields.
    """
    malformed = rows.get_malformed_records(
        unpack_archives(read_archives(spark, data_dir))
    )
    table_path = Run.start(spark, "quarantine").folder
    malformed.write.parquet(table_path)
    return spark.read.schema(malformed.schema).parquet(table_path)


def read_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read warehouse records normalized for comparison: padded, with missing values blank.

    Archives that the comparison cannot read are exported as ``rejected_archives``.
    """
    records, rejected = rows.get_text_rows(
        unpack_archives(read_archives(spark, data_dir, WAREHOUSE))
    )
    Run.start(spark, "text-tables").export(rejected, "rejected_archives")
    return records.drop("folder")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the current export, without sampling.

    Uses the first of boolean, bigint, double, date and timestamp that matches all non-empty
    values, falling back to string. Codes with leading zeros remain strings.
    """
    unpacked = unpack_archives(read_archives(spark, data_dir, CURRENT))
    columns = infer_columns(unpacked.readable, unpacked.well_formed())
    return columns.select(
        *PAIR_KEY, "column_no", "column_name", "column_type", "value_count"
    )


def mirror_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current columns: null and distinct counts, longest and most frequent value.

    Statistics are exact and use the raw text of well-formed records. Only empty fields are null.
    """
    unpacked = unpack_archives(read_archives(spark, data_dir, CURRENT))
    files = unpacked.readable.select(*PAIR_KEY, "file_id", "header")
    profile = profile_columns(files, unpacked.well_formed())
    return profile.drop("file_id")


def discover_table_keys(
    spark: SparkSession, data_dir: str, max_width: int = 3
) -> DataFrame:
    """Discover the candidate keys of each table, since exports do not declare any.

    Returns one row per minimal key of up to ``max_width`` columns. Duplicate records count once,
    so they do not violate uniqueness.
    """
    unpacked = unpack_archives(read_archives(spark, data_dir, CURRENT))
    files = stage(unpacked.readable)
    records = unpacked.well_formed(files).withColumnRenamed("block_count", "shards")
    keys = find_minimal_keys(records, max_width)
    return keys.join(files, "file_id").select(
        *PAIR_KEY,
        F.array_join(F.transform("places", lambda index: index + 1), ",").alias(
            "column_positions"
        ),
        select_fields(F.col("header"), F.col("places")).alias("column_names"),
        "distinct_rows",
    )


def find_type_outliers(
    spark: SparkSession, data_dir: str, min_share: float = 0.9
) -> DataFrame:
    """Find current export values that force a numeric, boolean or datetime column to string.

    Returns one row per outlier, with its record number and the ``likely_type`` matched by at least
    ``min_share`` of the column's values. Once they are corrected, the column loads with that type.
    """
    unpacked = unpack_archives(read_archives(spark, data_dir, CURRENT))
    return quality.detect_type_outliers(unpacked, min_share).drop("folder")


def find_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, which inflate reports but do not show up in the diff.

    Returns one row per archive and duplicated well-formed record, compared as raw text.
    """
    return quality.find_duplicate_records(
        unpack_archives(read_archives(spark, data_dir))
    )


def check_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys between a site's current tables and count the rows a join would drop.

    Returns one row per child table and shared ID column. ``parent_file`` is the table in which
    that column is a key, or null if there is none. ``orphan_values`` and ``orphan_ids`` count the
    values and distinct IDs missing from the parent.
    """
    unpacked = unpack_archives(read_archives(spark, data_dir, CURRENT))
    return quality.check_referential_integrity(unpacked).drop("folder")


def detect_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each CSV's delimiter, quote and header, so external exports need no configuration.

    Returns one row per readable archive, based on all of its lines. ``consistency`` is the fraction
    of lines that are complete records with the most common field count.
    """
    return dialects.detect_dialects(read_archives(spark, data_dir))


def detect_foreign_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dialect of each CSV from a site's other systems, including headerless files.

    Returns one row per readable archive in ``foreign_files``, with the same schema as
    ``detect_csv_dialect``.
    """
    return dialects.detect_dialects(
        read_archives(spark, data_dir, table="foreign_files")
    )


def plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which archives a refresh would add, remove, rename, repack or change.

    Returns one row per archive name in either export, with both hashes. Nothing is loaded, and
    modification times are ignored.
    """
    archives = read_archives(spark, data_dir, PREVIOUS, CURRENT)
    return changes.classify_changes(archives, PREVIOUS, CURRENT)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that a refresh would add, remove or retype, before they break a report.

    Covers archives that are readable in both exports. Changes to column order or name casing do
    not count as drift.
    """
    archives = read_archives(spark, data_dir, PREVIOUS, CURRENT)
    return changes.column_changes(archives, PREVIOUS, CURRENT)


def snapshot_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted or deleted between the previous and current exports.

    Rows are compared as raw text on the columns common to both exports, with an occurrence count
    for each export. An update appears as one delete and one insert.
    """
    archives = read_archives(spark, data_dir, PREVIOUS, CURRENT)
    return changes.row_changes(archives, PREVIOUS, CURRENT)


def count_large_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and records in very large unpacked CSV files with multiline quoted values.

    Returns one row per file. ``ends_in_quote`` flags an unclosed quote, as in a truncated file.
    """
    return count_line_records(read_table(spark, data_dir, "csv_lines"))


def parse_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse very large CSV files into numbered records, with null fields for malformed records.

    A record is ``well_formed`` if its field count matches the header and quotes enclose only whole
    fields. ``first_line_no`` is the line where the record starts in the source file.
    """
    return parse_lines(read_table(spark, data_dir, "csv_lines")).records.select(
        F.col("file_id").alias("file_name"),
        "record_no",
        "first_line_no",
        "well_formed",
        F.when(F.col("well_formed"), empty_as_null(F.col("fields"))).alias(
            "field_values"
        ),
    )
