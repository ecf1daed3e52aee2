"""CSV dialect detection: infer each file's delimiter, quote and header from all of its lines."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import is_true, sum_where
from mirrorhouse.functions.fields import count_char
from mirrorhouse.functions.text import is_missing
from mirrorhouse.functions.types import compatible_type_bits
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.sources.archives import ARCHIVE_KEY
from mirrorhouse.sources.records import DIALECT_COLUMNS, unpack_archives
from mirrorhouse.workspace import stage, staged_result

# Candidates in order of preference.
DELIMITERS = (",", ";", "\t", "|")
QUOTES = ('"', "'")

DEFAULT_DIALECT = {"delimiter": DELIMITERS[0], "quote": QUOTES[0], "has_header": True}

# Fraction of a single-column file's lines that may be malformed without changing its delimiter.
MAX_MALFORMED_LINE_RATIO = 0.1

# Lines never contain a newline or this noncharacter, so each physical line parses as one field.
_RAW_LINE_DIALECT = {"delimiter": "\n", "quote": "\uffff", "has_header": True}

_YEAR_PATTERN = r"^(?:19|20)\d\d\z"
_CANDIDATE_KEY = [*ARCHIVE_KEY, "preference", "delimiter", "quote"]


@staged_result
def detect_dialects(archives: DataFrame) -> DataFrame:
    """Detect ``delimiter``, ``quote`` and ``has_header`` for each readable archive.

    Also returns the supporting metrics ``column_count``, ``uses_quotes`` and ``consistency``: the
    fraction of lines that are complete records with the most common field count.
    """
    dialect_cols = {name: F.lit(value) for name, value in _RAW_LINE_DIALECT.items()}
    unpacked = unpack_archives(archives.withColumns(dialect_cols))
    first_lines = unpacked.readable.selectExpr(
        *ARCHIVE_KEY, "header[0] AS line", "true AS is_first"
    )
    lines = first_lines.union(
        unpacked.records().selectExpr(*ARCHIVE_KEY, "fields[0]", "false")
    )
    best_dialects = stage(_select_best_dialects(_score_candidates(lines)))
    headers = _detect_headers(archives.join(best_dialects, ARCHIVE_KEY))
    metrics = ["column_count", "uses_quotes", "consistency"]
    return best_dialects.join(headers, ARCHIVE_KEY).select(
        *ARCHIVE_KEY, *DIALECT_COLUMNS, *metrics
    )


def with_dialects(archives: DataFrame) -> DataFrame:
    """Add the detected dialect columns to ``archives`` for downstream loads to use."""
    dialects = detect_dialects(archives).select(*ARCHIVE_KEY, *DIALECT_COLUMNS)
    return archives.join(dialects, ARCHIVE_KEY, "left").fillna(DEFAULT_DIALECT)


def _score_candidates(lines: DataFrame) -> DataFrame:
    """Score how well each dialect parses a file's lines into complete records of equal width."""
    # Most lines are identical once their text is masked, so test each distinct pattern only once.
    pattern = F.regexp_replace(
        "line", f"[^{''.join(DELIMITERS + QUOTES)}]++", "x"
    ).alias("line")
    pattern_counts = lines.groupBy(*ARCHIVE_KEY, "is_first", pattern).agg(
        F.count("*").alias("copies")
    )
    candidates = [
        _dialect_candidate(-rank, *pair)
        for rank, pair in enumerate(product(DELIMITERS, QUOTES))
    ]

    stripped, delimiter, quote, width = map(
        F.col, ("bare", "delimiter", "quote", "width")
    )
    # The width is null for a line with an unclosed quoted field.
    has_open_quote = stripped.startswith(quote) | stripped.contains(
        F.concat(delimiter, quote)
    )
    width_counts = (
        pattern_counts.select("*", F.inline(F.array(*candidates)))
        .groupBy(
            *_CANDIDATE_KEY,
            F.when(~has_open_quote, count_char(stripped, delimiter) + 1).alias("width"),
        )
        .agg(
            F.sum("copies").alias("lines"),
            sum_where(stripped != F.col("line"), "copies").alias("quoted"),
            F.bool_or(F.col("is_first") & stripped.contains(delimiter)).alias(
                "splits_first"
            ),
        )
    )
    by_candidate = width_counts.repartition(*ARCHIVE_KEY).groupBy(_CANDIDATE_KEY)
    return by_candidate.agg(
        F.bool_or("splits_first").alias("splits_first"),
        (_modal_width_line_count(width.isNotNull()) / F.sum("lines")).alias(
            "consistency"
        ),
        _modal_width_line_count(width > 1).alias("split_lines"),
        (sum_where(width > 1, "lines") / F.sum("lines")).alias("split_share"),
        sum_where(width.isNotNull(), "quoted").alias("quoted_lines"),
    )


def _modal_width_line_count(condition: Column) -> Column:
    """Return the line count of the most common width among those matching ``condition``."""
    return F.max(F.when(condition, F.col("lines")).otherwise(0))


def _select_best_dialects(scores: DataFrame) -> DataFrame:
    """Select, per file, the delimiter that yields the most complete records of equal width.

    Properly quoted fields raise the score because they rarely occur by chance with the wrong
    delimiter. If no delimiter splits the first line, the file is treated as single-column and gets
    the delimiter that splits the fewest other lines. Per-line widths are unreliable for multiline
    values, so the quote character is chosen by how often it encloses fields.
    """
    single_column_score = -F.greatest("split_share", F.lit(MAX_MALFORMED_LINE_RATIO))
    multi_column_score = F.col("split_lines") + F.col("quoted_lines")
    score = F.when(F.col("splits_first"), multi_column_score).otherwise(
        single_column_score
    )
    delimiter_window = Window.partitionBy(*ARCHIVE_KEY, "delimiter")
    delimiter_score = F.max(F.struct("splits_first", score, "preference")).over(
        delimiter_window
    )
    ranked = scores.withColumn("merit", delimiter_score)
    return latest_per_key(
        ranked, ARCHIVE_KEY, ["merit", "quoted_lines", "preference"]
    ).selectExpr(*_CANDIDATE_KEY, "quoted_lines > 0 AS uses_quotes", "consistency")


def _dialect_candidate(preference: int, delimiter: str, quote: str) -> Column:
    """Build a candidate dialect struct, where ``bare`` is the line with quoted fields removed."""
    body_regex = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
    quoted_regex = (
        f"{quote}(?<![^{delimiter}]{quote}){body_regex}{quote}(?![^{delimiter}])"
    )
    line = F.col("line")
    stripped = F.when(
        line.contains(quote), F.regexp_replace(line, quoted_regex, "")
    ).otherwise(line)
    return F.struct(
        F.lit(preference).alias("preference"),
        F.lit(delimiter).alias("delimiter"),
        F.lit(quote).alias("quote"),
        stripped.alias("bare"),
    )


def _detect_headers(archives: DataFrame) -> DataFrame:
    """Detect whether each file's first record is a header.

    It is a header unless at least one field looks like data and none looks like a column name.
    A field looks like data if it recurs in its column, or shares a numeric, boolean or datetime
    type with values below it. A year above other numbers is an exception, as in
    ``Course,2023,2024``. A field looks like a column name if it is the only plain text in its
    column. Blank names and repeated header rows are ignored.
    """
    unpacked = unpack_archives(archives.withColumn("has_header", F.lit(True)))
    files = unpacked.readable.select(*ARCHIVE_KEY, "file_id", "block_count", "header")
    first = F.col("first")
    value = F.col("value")
    first_types = compatible_type_bits(F.col("first"))
    column_stats = (
        unpacked.well_formed(files.drop(*ARCHIVE_KEY))
        .filter("fields != header")
        .select("file_id", "header", F.posexplode("fields").alias("place", "value"))
        .filter(value != "")
        .groupBy("file_id", "place", F.get("header", "place").alias("first"))
        .agg(
            F.bool_or(value == F.get("header", "place")).alias("recurs"),
            F.bit_or(compatible_type_bits(value)).alias("some_types"),
            F.bool_and(compatible_type_bits(value) != 0).alias("all_typed"),
            F.bool_and(value.rlike(_YEAR_PATTERN)).alias("all_years"),
        )
        .filter(~is_missing(first))
    )
    is_year_label = first.rlike(_YEAR_PATTERN) & ~F.col("all_years")
    looks_like_data = (
        F.col("recurs") | (first_types.bitwiseAND(F.col("some_types")) != 0)
    ) & ~is_year_label
    looks_like_name = F.col("all_typed") & (first_types == 0) & first.rlike(r"\p{L}")
    is_data = F.bool_or(looks_like_data) & ~F.bool_or(looks_like_name)
    first_row_flags = column_stats.groupBy("file_id").agg(is_data.alias("is_data"))
    return files.join(first_row_flags, "file_id", "left").select(
        *ARCHIVE_KEY,
        (~is_true(F.col("is_data"))).alias("has_header"),
        F.size("header").cast("bigint").alias("column_count"),
    )
