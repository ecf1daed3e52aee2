"""Reconcile two export folders, batching all sites' archive pairs into a few Spark jobs.

``archives`` contains both folders; ``left`` is the warehouse folder name and ``right`` the hub's.
Archives are joined on site and exact file name, and right-only archives are ignored.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.columns import is_true
from mirrorhouse.functions.fields import lowercase_header
from mirrorhouse.functions.names import stem, subfolder_path
from mirrorhouse.functions.text import MISSING_TOKENS
from mirrorhouse.functions.times import run_stamp
from mirrorhouse.operators.diff import (
    HTML_SAMPLE_ROWS,
    count_rows_by_side,
    is_singleton,
    side_label,
)
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.operators.ordering import SortedRows
from mirrorhouse.plans.exports.rows import OVERLONG
from mirrorhouse.plans.exports.unpack import extract_first_csvs
from mirrorhouse.plans.reconcile.pairs import (
    ArchivePairs,
    NormalizationRules,
    select_compared_archives,
)
from mirrorhouse.sinks.csv import write_many_csvs
from mirrorhouse.sources.archives import PAIR_KEY, list_archives
from mirrorhouse.sources.records import UNREADABLE
from mirrorhouse.workspace import checkpoint, scratch_space

# The header of each site's summary file.
SUMMARY_HEADER = ["File", "Rows_EDW", "Rows_DHUB", "Difference", "Diff_File"]

_COUNT_COLUMNS = ["rows_edw", "rows_dhub", "difference"]


@dataclass(frozen=True)
class ReconciliationResult:
    """Result of ``reconcile``, returned after its output files have been written.

    ``summary`` has one row per left archive. Its ``obstacle`` column is the reason a pair can't be
    compared, or null if it can. ``html_edw`` and ``html_dhub`` list the columns stripped of HTML
    on each side. ``extracted`` lists the saved CSVs if extraction was requested.
    """

    summary: DataFrame
    singles: SortedRows
    extracted: DataFrame | None

    def differences(self) -> DataFrame:
        """Return all diff rows, with ``diff_no`` as the row number within each diff file."""
        numbered = self.singles.numbered("diff_no")
        return numbered.select(
            *PAIR_KEY, "diff_no", "field_values", side_label().alias("source")
        )

    def extraction_totals(self) -> DataFrame:
        """Count the archives read and the CSVs saved for each site."""
        if self.extracted is None:
            df = self.summary
            archive_count = F.count("*") + F.count_if("has_partner")
            is_saved = F.lit(False)
        else:
            df = self.extracted
            archive_count = F.count("*")
            is_saved = F.col("status") == "saved"
        return df.groupBy("site").agg(
            archive_count.alias("archives"), F.count_if(is_saved).alias("saved")
        )


def reconcile_folders(
    spark: SparkSession,
    left_folders: str | Mapping[str, str],
    right_folders: str | Mapping[str, str],
    output: str,
    **options,
) -> ReconciliationResult:
    """Run ``reconcile`` on two folders of ZIP files, or on two folders per site."""
    left = list_archives(spark, left_folders, folder="edw")
    right = list_archives(spark, right_folders, folder="dhub")
    return reconcile(left.union(right), "edw", "dhub", output, **options)


def reconcile(
    archives: DataFrame,
    left: str,
    right: str,
    output: str,
    *,
    always_diff: bool = False,
    extract: bool = False,
    single_file: bool = False,
    stamp: str | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    html_sample_rows: int | None = HTML_SAMPLE_ROWS,
    html_columns: Collection[str] = (),
) -> ReconciliationResult:
    """Count each pair's rows, and write diffs and a summary to ``{output}/{site}``.

    Rows are compared only where the counts differ, unless ``always_diff`` is set. A diff contains
    the sorted, normalized rows that occur exactly once across both sides; empty diffs aren't
    written. ``extract`` also saves the CSVs under ``{output}/extracted``. A pair that can't be read
    or aligned is marked ``failed`` without aborting the run. See ``NormalizationRules`` for the
    last three options.
    """
    output = storage.qualify_path(archives.sparkSession, output)
    stamp = stamp or run_stamp()
    should_diff = F.isnotnull("difference") if always_diff else F.col("difference") != 0
    rules = NormalizationRules(missing_tokens, html_sample_rows, html_columns)
    with scratch_space():
        archive_pairs = ArchivePairs(archives, left, right, rules)
        unmatched = _sort_unmatched_rows(archive_pairs, should_diff)
        summary = checkpoint(
            _summarize_pairs(archive_pairs.pairs, unmatched.rows, should_diff)
        )

    csv_rows = _build_diff_csv_rows(unmatched.with_slice("part_no"), output, stamp)
    single_file_rows = csv_rows.drop("part_no").withColumn(
        "position", F.col("field_values")
    )
    write_many_csvs(single_file_rows if single_file else csv_rows)
    write_many_csvs(_build_summary_csv_rows(summary, output, stamp))
    extracted = (
        extract_compared_csvs(archives, left, right, output) if extract else None
    )
    return ReconciliationResult(summary, unmatched, extracted)


def _sort_unmatched_rows(
    archive_pairs: ArchivePairs, should_diff: Column
) -> SortedRows:
    """Sort unmatched rows, joining headers first so partitions can be written without a shuffle."""
    row_counts = count_rows_by_side(
        archive_pairs.normalized_rows(should_diff), [*PAIR_KEY, "field_values"]
    )
    headers = archive_pairs.pairs.select(*PAIR_KEY, "left.header")
    unmatched = row_counts.filter(is_singleton()).join(headers, PAIR_KEY)
    return SortedRows(unmatched, ["field_values"], PAIR_KEY)


def _summarize_pairs(
    pairs: DataFrame, unmatched: DataFrame, should_diff: Column
) -> DataFrame:
    totals = unmatched.groupBy(PAIR_KEY).agg(
        F.sum("left_count").alias("only_edw"), F.sum("right_count").alias("only_dhub")
    )
    error_statuses = [UNREADABLE, OVERLONG]
    has_read_error = F.col("left.status").isin(error_statuses) | F.col(
        "right.status"
    ).isin(error_statuses)
    return pairs.join(totals, PAIR_KEY, "left").select(
        *PAIR_KEY,
        *_COUNT_COLUMNS,
        F.isnotnull("only_edw").alias("diff_file"),
        is_true(has_read_error | (should_diff & F.isnotnull("obstacle"))).alias(
            "failed"
        ),
        *(F.zeroifnull(name).alias(name) for name in ("only_edw", "only_dhub")),
        F.isnotnull("right").alias("has_partner"),
        "obstacle",
        _html_column_names("left").alias("html_edw"),
        _html_column_names("right").alias("html_dhub"),
    )


def _html_column_names(side: str) -> Column:
    return F.filter("left.header", lambda _, index: F.get(f"{side}.is_html", index))


def _build_diff_csv_rows(unmatched: DataFrame, output: str, stamp: str) -> DataFrame:
    has_source_column = F.array_contains(lowercase_header(F.col("header")), "source")
    label_name = F.when(has_source_column, "diff_source").otherwise("source")
    return unmatched.withColumns(
        {
            "folder": subfolder_path(output, "site"),
            "name": F.concat(stem(F.col("file_name")), F.lit(f"-diff{stamp}.csv")),
            "header": F.array_append("header", label_name),
            "fields": F.array_append("field_values", side_label()),
        }
    )


def _build_summary_csv_rows(summary: DataFrame, output: str, stamp: str) -> DataFrame:
    counts = [F.col(name).cast("string") for name in _COUNT_COLUMNS]
    has_diff = F.when(F.col("diff_file"), "True").otherwise("False")
    return summary.select(
        subfolder_path(output, "site").alias("folder"),
        F.lit(f"summary-differences-{stamp}.csv").alias("name"),
        F.lit(SUMMARY_HEADER).alias("header"),
        F.col("file_name").alias("position"),
        F.array("file_name", *counts, has_diff).alias("fields"),
    )


def extract_compared_csvs(
    archives: DataFrame, left: str, right: str, output: str
) -> DataFrame:
    """Extract the CSVs used in a comparison; ``site_archives`` is the archive count per site."""
    extracted = extract_first_csvs(
        select_compared_archives(archives, left, right), f"{output}/extracted"
    )
    totals = extracted.groupBy("site").agg(F.count("*").alias("site_archives"))
    return lookup_join(extracted, totals, "site")
