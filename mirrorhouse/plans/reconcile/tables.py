"""Compare two large all-text exports of the same dataset without using a key."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import is_true, quoted, sum_where
from mirrorhouse.functions.markup import looks_like_html
from mirrorhouse.functions.text import is_missing
from mirrorhouse.operators import diff
from mirrorhouse.operators.ordering import SortedRows
from mirrorhouse.operators.similarity import jaccard_join
from mirrorhouse.sinks.csv import write_csv

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


@dataclass(frozen=True)
class TextExports:
    """The warehouse (``left``) and hub (``right``) exports of the same dataset.

    Both have the string ``columns`` and a unique ``row_no`` that records the file order. If
    ``html_columns`` is None, HTML columns are detected separately from each side's first rows.
    """

    left: DataFrame
    right: DataFrame
    columns: Sequence[str]
    html_columns: Collection[str] | None = None

    def normalize(self, df: DataFrame) -> DataFrame:
        """Normalize one side's data columns for comparison."""
        html_columns = self.html_columns
        if html_columns is None:
            html_columns = diff.detect_html_columns(df, self.columns, "row_no")
        return diff.normalize_table(df, self.columns, html_columns)

    def raw_rows(self) -> DataFrame:
        """Return the union of both sides' raw rows, with ``row_no`` and ``is_left``."""
        return diff.union_sides(self.left, self.right, ["row_no", *self.columns])

    def normalized_rows(self) -> DataFrame:
        """Return the union of both sides' normalized rows, with ``row_no`` and ``is_left``."""
        sides = self.normalize(self.left), self.normalize(self.right)
        return diff.union_sides(*sides, ["row_no", *self.columns])


def write_diff(
    exports: TextExports, path: str, source_column: str = "source"
) -> DataFrame:
    """Return the rows that occur exactly once across both exports.

    ``diff_no`` numbers them in lexicographic order. A non-empty diff is also written to ``path``
    as sorted CSV.
    """
    sides = exports.normalize(exports.left), exports.normalize(exports.right)
    unmatched = diff.diff_tables(*sides, exports.columns, source_column)
    sorted_diff = SortedRows(unmatched, exports.columns)
    if not sorted_diff.rows.isEmpty():
        write_csv(sorted_diff.rows, path)
    return sorted_diff.numbered("diff_no").select(
        "diff_no", *map(quoted, unmatched.columns)
    )


def diff_counts(exports: TextExports) -> DataFrame:
    """Return rows whose occurrence counts differ between the exports, with both counts."""
    row_counts = diff.count_rows_by_side(exports.normalized_rows(), exports.columns)
    renames = {"left_count": "edw_count", "right_count": "dhub_count"}
    return row_counts.filter("left_count != right_count").withColumnsRenamed(renames)


def diff_by_group(exports: TextExports, group_column: str) -> DataFrame:
    """Count total and unmatched rows for each normalized value of ``group_column``."""
    row_counts = diff.count_rows_by_side(exports.normalized_rows(), exports.columns)
    return row_counts.groupBy(quoted(group_column)).agg(
        F.sum("left_count").alias("rows_edw"),
        F.sum("right_count").alias("rows_dhub"),
        (F.sum("left_count") - F.sum("right_count")).alias("difference"),
        sum_where(diff.is_singleton(), "left_count").alias("only_edw"),
        sum_where(diff.is_singleton(), "right_count").alias("only_dhub"),
    )


def pair_similar_rows(exports: TextExports, threshold: float = 0.7) -> DataFrame:
    """Return left/right diff row pairs with a Jaccard similarity of at least ``threshold``.

    Tokens are words qualified by column. A match is most likely one row before and after an edit.
    """

    def tokenize_column(text: Column, index: Column) -> Column:
        words = F.array_distinct(F.array_remove(F.split(text, " "), ""))
        return F.transform(words, lambda word: F.concat_ws(" ", index, word))

    row_no = F.min("row_no").alias("id")
    row_counts = diff.count_rows_by_side(
        exports.normalized_rows(), exports.columns, row_no
    )
    tokens = F.flatten(
        F.transform(F.array(*map(quoted, exports.columns)), tokenize_column)
    )
    token_sets = row_counts.filter(diff.is_singleton()).select(
        (F.col("left_count") == 1).alias("is_left"), "id", tokens.alias("tokens")
    )
    return jaccard_join(token_sets, threshold).toDF(
        "edw_row_no", "dhub_row_no", "similarity"
    )


def profile_html_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report whether each column's first rows contain HTML, and its total HTML row count."""

    def aggregate_html_stats(text: Column) -> Column:
        html_row_no = F.when(looks_like_html(text), F.col("row_no"))
        return F.struct(
            F.count(html_row_no).alias("html_rows"),
            F.min(html_row_no).alias("first_html_row"),
        )

    sample_cutoff = diff.cutoff_value(df, "row_no", diff.HTML_SAMPLE_ROWS)
    return _summarize_columns(df, columns, aggregate_html_stats).select(
        "column_name",
        is_true(F.col("first_html_row") <= sample_cutoff).alias("flagged"),
        "html_rows",
        "first_html_row",
    )


def estimate_distinct_counts(exports: TextExports) -> DataFrame:
    """Estimate each column's count of distinct raw values, per side and across both sides."""

    def build_sketches(value: Column) -> Column:
        return F.struct(
            F.hll_sketch_agg(F.when(F.col("is_left"), value), _HLL_PRECISION).alias(
                "edw"
            ),
            F.hll_sketch_agg(F.when(~F.col("is_left"), value), _HLL_PRECISION).alias(
                "dhub"
            ),
        )

    values = {name: F.col(quoted(name)) for name in exports.columns}
    cleaned = exports.raw_rows().withColumns(
        {name: F.when(~is_missing(value), value) for name, value in values.items()}
    )
    return _summarize_columns(cleaned, exports.columns, build_sketches).select(
        "column_name",
        F.hll_sketch_estimate("edw").alias("edw_distinct"),
        F.hll_sketch_estimate("dhub").alias("dhub_distinct"),
        F.hll_sketch_estimate(F.hll_union("edw", "dhub")).alias("union_distinct"),
    )


def _summarize_columns(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Build one summary row per column in one scan. ``agg_fn`` returns a struct of aggregates."""
    wide = df.agg(*(agg_fn(F.col(quoted(name))).alias(name) for name in columns))
    return wide.unpivot([], None, "column_name", "summary").select(
        "column_name", "summary.*"
    )
