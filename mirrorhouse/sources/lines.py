"""Parse multiline CSV files that are too large for a single task.

A *lines* DataFrame has ``file_name``, ``line_no`` (increasing, gaps allowed) and ``line_text``.

Whether a line starts a record depends on all preceding quotes, which is why Spark's CSV reader
assigns such a file to a single task. This module summarizes each span of lines for both possible
entry states: outside quotes and inside. The summaries are merged into wider spans, then the actual
state is propagated back down: a parallel prefix scan in which no window holds more than one span.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.fields import count_char, is_strictly_quoted, split_fields
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.session import configure_session
from mirrorhouse.sources.zipped import MAX_VALUE_BYTES
from mirrorhouse.workspace import stage

# Bits of the line number consumed by each span level; a final level covers the remaining bits.
SPAN_BITS = (14, 22)

_BOM = "\ufeff"
_RECORD_KEY = ["file_name", "record_no"]


@dataclass(frozen=True)
class ParsedLines:
    """File metadata and records parsed from CSV lines, with the file name as ``file_id``.

    ``files`` has ``file_id``, ``header``, ``text_size`` and ``record_count``. ``records`` has
    ``file_id``, ``record_no``, ``first_line_no``, ``text_offset``, ``well_formed`` and ``fields``.
    """

    files: DataFrame
    records: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or a folder's ``.csv`` files, splitting files across tasks."""
    text_df = configure_session(spark).read.text(
        path, lineSep="\n", pathGlobFilter="*.[cC][sS][vV]"
    )
    # A split's line count can barely exceed its byte count, so line numbers increase within a file.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    lines = text_df.select(
        (2 * F.col("_metadata.file_block_start") + row_index).alias("line_no"),
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    # Splits depend on the current cluster size, so materialize to keep the line numbers stable.
    return stage(lines)


def count_line_records(
    lines: DataFrame, span_bits: Sequence[int] = SPAN_BITS
) -> DataFrame:
    """Return ``line_count``, ``record_count`` and ``ends_in_quote`` for each file.

    Every non-header line that starts outside quotes counts as a record, even if blank or malformed.
    """
    units = _lines_to_scan_units(lines, starts=F.lit(1), extent=F.lit(1))
    for bits in (*span_bits, None):
        units = _summarize_spans(_scan_spans(units, bits))
    return units.select(
        "file_name",
        F.col("extent").alias("line_count"),
        (F.col("starts_outside") - 1).alias("record_count"),
        (F.col("flips") == 1).alias("ends_in_quote"),
    )


def parse_lines(lines: DataFrame, span_bits: Sequence[int] = SPAN_BITS) -> ParsedLines:
    """Assemble lines into numbered records and split them into fields, skipping blank records.

    A record is well-formed if it is strictly quoted and has as many fields as its file's header.
    """
    record_lines = stage(_assign_lines_to_records(lines, span_bits))
    single_line_df = record_lines.filter("fields IS NOT NULL").drop(
        "piece", "left_open"
    )
    records = single_line_df.unionByName(
        stage(_assemble_multiline_records(record_lines.filter("piece IS NOT NULL")))
    )
    files = stage(_describe_files(records))

    record_no = F.col("record_no") - F.col("header_no")
    record_count = F.col("last_no") - F.col("header_no")
    field_count_matches = F.array_size("fields").eqNullSafe(F.array_size("header"))
    file_id = F.col("file_name").alias("file_id")
    data_records = records.join(files, "file_name").filter(record_no > 0)
    return ParsedLines(
        files.select(
            file_id, "header", "text_size", record_count.alias("record_count")
        ),
        data_records.select(
            file_id,
            record_no.alias("record_no"),
            F.col("line_no").alias("first_line_no"),
            "text_offset",
            (F.col("strict") & field_count_matches).alias("well_formed"),
            "fields",
        ),
    )


def _describe_files(records: DataFrame) -> DataFrame:
    # The header is the second record if the first line contains only a byte order mark.
    header_candidates = records.filter("record_no <= 2").groupBy("file_name")
    headers = header_candidates.agg(
        F.min("record_no").alias("header_no"),
        F.min_by("fields", "record_no").alias("header"),
    )
    file_stats = records.groupBy("file_name").agg(
        F.max("record_no").alias("last_no"), F.max("text_offset").alias("text_size")
    )
    return headers.join(file_stats, "file_name")


def _lines_to_scan_units(lines: DataFrame, starts: Column, extent: Column) -> DataFrame:
    """Convert each line to a scan unit, which summarizes a range of lines in four numbers.

    These are its quote parity (``flips``), the number of records it starts when entered outside
    quotes (``starts_outside``) or inside (``starts_inside``), and its size (``extent``).
    """
    return lines.select(
        "file_name",
        "line_text",
        F.col("line_no").alias("unit"),
        (count_char(F.col("line_text"), '"') % 2).alias("flips"),
        starts.alias("starts_outside"),
        F.lit(0).alias("starts_inside"),
        extent.alias("extent"),
    )


def _span_prefix_sum(value: Column) -> Column:
    """Return the exclusive prefix sum of ``value`` over the units in each span."""
    window = Window.partitionBy("file_name", "span").orderBy("unit")
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _select_by_flag(flag_col: str, true_col: str, false_col: str) -> Column:
    return F.when(F.col(flag_col), F.col(true_col)).otherwise(F.col(false_col))


def _scan_spans(units: DataFrame, bits: int | None) -> DataFrame:
    """Assign units to spans and compute their record starts for each span entry state.

    If ``bits`` is None, each file is a single span.
    """
    return (
        units.withColumn(
            "span", F.lit(0) if bits is None else F.shiftright("unit", bits)
        )
        .withColumn("flipped", _span_prefix_sum(F.col("flips")) % 2 == 1)
        .withColumn(
            "if_outside", _select_by_flag("flipped", "starts_inside", "starts_outside")
        )
        .withColumn(
            "if_inside", _select_by_flag("flipped", "starts_outside", "starts_inside")
        )
    )


def _summarize_spans(scanned_df: DataFrame) -> DataFrame:
    """Aggregate each span into a single unit for the next scan level."""
    totals = scanned_df.groupBy("file_name", "span").agg(
        (F.sum("flips") % 2).alias("flips"),
        F.sum("if_outside").alias("starts_outside"),
        F.sum("if_inside").alias("starts_inside"),
        F.sum("extent").alias("extent"),
    )
    return totals.withColumnRenamed("span", "unit")


def _with_entry_states(units: DataFrame, span_bits: Sequence[int]) -> DataFrame:
    """Add each unit's entry state: ``inside``, ``starts_before`` and ``extent_before``."""
    initial_state = {
        "inside": F.lit(False),
        "starts_before": F.lit(0),
        "extent_before": F.lit(0),
    }
    scanned_df = _scan_spans(units, span_bits[0] if span_bits else None)
    if span_bits:
        spans = _with_entry_states(stage(_summarize_spans(scanned_df)), span_bits[1:])
        span_states = spans.select(
            "file_name", F.col("unit").alias("span"), *initial_state
        )
        units_with_state = scanned_df.join(span_states, ["file_name", "span"])
    else:
        units_with_state = scanned_df.withColumns(initial_state)
    starts = _select_by_flag("inside", "if_inside", "if_outside")
    return units_with_state.select(
        *units.columns,
        (F.col("inside") != F.col("flipped")).alias("inside"),
        (F.col("starts_before") + _span_prefix_sum(starts)).alias("starts_before"),
        (F.col("extent_before") + _span_prefix_sum(F.col("extent"))).alias(
            "extent_before"
        ),
    )


def _is_blank(text_col: str) -> Column:
    return F.col(text_col).isin("", "\r")


def _assign_lines_to_records(lines: DataFrame, span_bits: Sequence[int]) -> DataFrame:
    """Assign ``record_no`` to lines, with ``fields`` for whole records or ``piece`` for fragments."""
    raw, text, in_quotes, ends_in_quote = map(
        F.col, ("line_text", "text", "inside", "left_open")
    )
    units = _lines_to_scan_units(
        lines, (~_is_blank("line_text")).cast("int"), F.octet_length(raw) + 1
    )
    has_bom = (F.col("extent_before") == 0) & raw.startswith(_BOM)
    ends_in_cr = ~ends_in_quote & text.endswith("\r")
    trimmed_df = (
        _with_entry_states(units, span_bits)
        .withColumn("left_open", in_quotes != (F.col("flips") == 1))
        .withColumn("text", F.when(has_bom, F.substr(raw, F.lit(2))).otherwise(raw))
        .filter(in_quotes | ~_is_blank("text"))
        .withColumn(
            "text", F.when(ends_in_cr, F.left(text, F.length(text) - 1)).otherwise(text)
        )
    )
    # Add the missing opening and closing quotes so a fragment can be validated as a whole record.
    balanced_text = F.concat_ws(
        "", F.when(in_quotes, '"'), text, F.when(ends_in_quote, '"')
    )
    return trimmed_df.select(
        "file_name",
        (F.col("starts_before") + (~in_quotes).cast("int")).alias("record_no"),
        F.col("unit").alias("line_no"),
        F.col("extent_before").alias("text_offset"),
        "left_open",
        is_strictly_quoted(balanced_text).alias("strict"),
        F.when(~in_quotes & ~ends_in_quote, split_fields(text)).alias("fields"),
        F.when(in_quotes | ends_in_quote, text).alias("piece"),
    )


def _assemble_multiline_records(fragments: DataFrame) -> DataFrame:
    """Assemble multiline records from their line fragments.

    Records are validated before their fragments are collected, because one unmatched quote can turn
    the rest of a file into a single record. A correctly quoted record that exceeds Spark's maximum
    value size raises an error.
    """
    is_strict = F.bool_and("strict") & ~F.bool_and("left_open")
    too_long = F.sum(F.octet_length("piece") + 1) > MAX_VALUE_BYTES
    error_msg = F.format_string(
        "%s: the record at line %d is longer than a Spark value can be",
        "file_name",
        F.min("line_no"),
    )
    validation_df = fragments.groupBy(_RECORD_KEY).agg(
        F.min("line_no").alias("line_no"),
        F.min("text_offset").alias("text_offset"),
        F.when(is_strict & too_long, F.raise_error(error_msg))
        .otherwise(is_strict)
        .alias("strict"),
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("line_no", "piece")))[
        "piece"
    ]
    valid_df = lookup_join(
        fragments, validation_df.filter("strict"), _RECORD_KEY, "left_semi"
    )
    text_df = valid_df.groupBy(_RECORD_KEY).agg(
        F.array_join(sorted_fragments, "\n").alias("text")
    )
    records = validation_df.join(text_df, _RECORD_KEY, "left")
    return records.withColumn("fields", split_fields(F.col("text"))).drop("text")
