"""Parse zipped CSV records for loading and comparison.

Loading drops records whose field count differs from the header's. Comparison pads short records
and rejects any file with an overlong record, because its columns may be misaligned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import is_true
from mirrorhouse.functions.fields import empty_as_null, select_fields
from mirrorhouse.functions.text import blank_missing
from mirrorhouse.sinks.typed_tables import deduplicate_column_names
from mirrorhouse.sources.archives import ARCHIVE_KEY
from mirrorhouse.sources.records import READABLE, UnpackedArchives
from mirrorhouse.workspace import stage

OVERLONG = "overlong"


def get_valid_records(unpacked: UnpackedArchives) -> DataFrame:
    """Return well-formed records as ``field_values``, with empty fields converted to null."""
    values = empty_as_null(F.col("fields")).alias("field_values")
    return unpacked.well_formed().select(*ARCHIVE_KEY, "record_no", values)


def get_malformed_records(unpacked: UnpackedArchives) -> DataFrame:
    """Return the records dropped during loading, with a ``reason`` of 'short' or 'overlong'."""
    field_count_diff = F.col("field_count") - F.col("width")
    malformed = unpacked.shapes().filter(field_count_diff != 0)
    return malformed.select(
        *ARCHIVE_KEY,
        "record_no",
        F.when(field_count_diff < 0, "short").otherwise(OVERLONG).alias("reason"),
        F.col("width").cast("bigint").alias("expected_fields"),
        F.col("fields").alias("field_values"),
    )


def with_row_counts(unpacked: UnpackedArchives) -> DataFrame:
    """Return all ``files`` with ``loaded_rows`` and ``compared_rows`` counts added.

    The ``status`` of a readable file with an overlong record becomes 'overlong'. Each count is
    null if the corresponding step (loading or comparison) rejects the file.
    """
    records = unpacked.shapes().withColumn(
        "excess", F.col("field_count") - F.col("width")
    )
    file_stats = records.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("excess") == 0).alias("well_formed"),
        F.bool_or(F.col("excess") > 0).alias("has_overlong"),
    )
    is_readable = F.col("status") == READABLE
    has_overlong = is_true(F.col("has_overlong"))
    return unpacked.files.join(file_stats, "file_id", "left").select(
        *unpacked.files.drop("status").columns,
        F.when(has_overlong, OVERLONG).otherwise(F.col("status")).alias("status"),
        F.when(is_readable, F.zeroifnull("well_formed")).alias("loaded_rows"),
        F.when(is_readable & ~has_overlong, F.zeroifnull("records")).alias(
            "compared_rows"
        ),
    )


def get_text_rows(unpacked: UnpackedArchives) -> tuple[DataFrame, DataFrame]:
    """Return padded records with missing values blanked, and rejected archives with a reason."""
    rejected = with_row_counts(unpacked).filter(F.col("status") != READABLE)
    rejected = stage(rejected.select(*ARCHIVE_KEY, "file_id", "status"))
    field_indices = F.sequence(F.lit(0), F.col("width") - 1)
    padded_fields = F.transform(
        select_fields(F.col("fields"), field_indices), blank_missing
    )
    rows = unpacked.records().join(rejected, "file_id", "left_anti")
    return (
        rows.select(*ARCHIVE_KEY, "record_no", padded_fields.alias("field_values")),
        rejected.selectExpr(*ARCHIVE_KEY, "status AS reason"),
    )


def read_archive_table(unpacked: UnpackedArchives, file_name: str) -> DataFrame:
    """Read one archive's well-formed records as string columns named after its header."""
    matches_file_name = F.col("file_name") == file_name
    headers = unpacked.readable.filter(matches_file_name).select("header").take(2)
    if len(headers) != 1:
        raise LookupError(f"{file_name!r} must name exactly one readable archive")
    column_names = deduplicate_column_names(headers[0].header)
    values = [
        F.nullif(F.col("fields")[index], F.lit(""))
        for index in range(len(column_names))
    ]
    return (
        unpacked.well_formed()
        .filter(matches_file_name)
        .select(values)
        .toDF(*column_names)
    )
