"""Queries that reconcile warehouse and hub exports, for whole folders or the posts table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.operators import diff
from mirrorhouse.plans.reconcile import folders, keyed, linkage, pairs, tables
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.archives import PAIR_KEY
from mirrorhouse.sources.tables import (
    CURRENT,
    POST_COLUMNS,
    POST_HTML_COLUMNS,
    WAREHOUSE,
    read_archives,
    read_table,
    read_tables,
)

_PAIR_COUNT_COLUMNS = ["rows_edw", "rows_dhub", "only_edw", "only_dhub"]


def _read_comparison_archives(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, str]:
    return read_archives(spark, data_dir, WAREHOUSE, CURRENT), WAREHOUSE, CURRENT


def _read_post_exports(
    spark: SparkSession, data_dir: str, detect_html: bool = False
) -> tables.TextExports:
    sides = read_tables(spark, data_dir, "edw_posts", "dhub_posts")
    return tables.TextExports(
        *sides, POST_COLUMNS, None if detect_html else POST_HTML_COLUMNS
    )


def pair_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archive presence and schema compatibility before a comparison.

    Returns one row per archive name in either folder. ``missing_columns`` are absent from the hub
    and block a comparison; ``extra_columns`` and column reordering don't.
    """
    return pairs.check_pairs(*_read_comparison_archives(spark, data_dir))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export folders' row counts, and write a summary and diffs for mismatches.

    Returns one row per warehouse archive. A pair is marked ``failed`` if a side can't be read, or
    if it needs a row-level diff and the hub is missing a column. ``diff_file`` indicates whether
    a diff file was written.
    """
    output = Run.start(spark, "reconciliation").folder
    summary = folders.reconcile(
        *_read_comparison_archives(spark, data_dir), output
    ).summary
    return summary.select(
        *PAIR_KEY, "rows_edw", "rows_dhub", "difference", "diff_file", "failed"
    )


def reconcile_diff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sorted, normalized diff of each pair whose row counts differ.

    The diff contains rows that occur exactly once across both sides. ``diff_no`` is the row number
    in the pair's diff file and ``source`` is the side the row came from.
    """
    output = Run.start(spark, "reconciliation").folder
    return folders.reconcile(
        *_read_comparison_archives(spark, data_dir), output
    ).differences()


def reconcile_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair's rows to detect changes that don't affect the row count.

    Returns one row per compared pair, with unmatched row counts per side. ``hidden_change`` flags
    pairs that differ despite equal counts. Skipped pairs are exported as ``uncompared_pairs``.
    """
    hidden_change = ((F.col("difference") == 0) & F.col("diff_file")).alias(
        "hidden_change"
    )
    return _compare_all_pairs(spark, data_dir).select(
        *PAIR_KEY, *_PAIR_COUNT_COLUMNS, hidden_change
    )


def reconcile_with_options(
    spark: SparkSession,
    data_dir: str,
    missing_tokens: Collection[str] = ("", "NULL", "N/A"),
    html_sample_rows: int | None = None,
    html_columns: Collection[str] = ("Body", "Thread"),
) -> DataFrame:
    """Compare every pair's rows using custom rules for missing values and HTML.

    The defaults use few missing-value tokens, preserving a surname like 'None', and scan all
    records for HTML. Returns one row per compared pair, with each side's HTML-stripped columns and
    unmatched row count. Skipped pairs are exported as ``uncompared_pairs``.
    """
    compared = _compare_all_pairs(
        spark,
        data_dir,
        missing_tokens=missing_tokens,
        html_sample_rows=html_sample_rows,
        html_columns=html_columns,
    )
    return compared.select(*PAIR_KEY, "html_edw", "html_dhub", *_PAIR_COUNT_COLUMNS)


def _compare_all_pairs(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    run = Run.start(spark, "reconciliation")
    summary = folders.reconcile(
        *_read_comparison_archives(spark, data_dir),
        run.folder,
        always_diff=True,
        stamp=run.stamp,
        **rules,
    ).summary
    uncompared = summary.filter("obstacle IS NOT NULL").select(*PAIR_KEY, "obstacle")
    run.export(uncompared, "uncompared_pairs")
    return summary.filter("obstacle IS NULL")


def reconcile_extract_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the compared CSVs under their archive member paths, as the ``extract`` option does.

    Returns one row per archive. A member whose path would escape the output folder is rejected as
    'unsafe_path'.
    """
    output = Run.start(spark, "reconciliation").folder
    return folders.extract_compared_csvs(
        *_read_comparison_archives(spark, data_dir), output
    ).drop("saved_as")


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's row overlap to decide which pairs need a full comparison.

    ``overlap`` is the Jaccard index of the sides' distinct normalized rows: 1 if they are the same.
    """
    return pairs.estimate_overlap(*_read_comparison_archives(spark, data_dir))


def detect_html_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post columns detected as HTML in the first ten rows, and HTML the sample misses.

    Returns one row per side and column. ``html_rows`` counts HTML values in the whole table. A
    column that isn't ``flagged`` is compared with its markup intact, even if that count is high.
    """
    posts = _read_post_exports(spark, data_dir)
    left, right = (
        tables.profile_html_columns(df, POST_COLUMNS).select(
            F.lit(label).alias("source"), "*"
        )
        for label, df in (
            (diff.LEFT_LABEL, posts.left),
            (diff.RIGHT_LABEL, posts.right),
        )
    )
    return left.union(right)


def normalize_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing-value tokens, HTML, case and whitespace in the warehouse's posts.

    HTML is stripped only from columns that contain it in the first ten rows. Numbers and dates
    aren't reformatted.
    """
    posts = read_table(spark, data_dir, "edw_posts")
    html_columns = diff.detect_html_columns(posts, POST_COLUMNS, "row_no")
    return diff.normalize_table(posts, POST_COLUMNS, html_columns)


def diff_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and export the posts that differ between the two exports, without using a key.

    Returns the normalized rows that occur exactly once across both sides, numbered in lexicographic
    order. HTML columns are detected separately from each side's first rows.
    """
    run = Run.start(spark, "diff")
    path = f"{run.folder}/posts-diff{run.stamp}.csv"
    return tables.write_diff(
        _read_post_exports(spark, data_dir, detect_html=True), path
    )


def diff_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posts by occurrence count to reveal duplicates that the standard diff omits.

    Returns one row per normalized post whose count differs between the sides.
    """
    return tables.diff_counts(_read_post_exports(spark, data_dir))


def reconcile_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differing posts by course, so that only affected courses need to be re-exported.

    Returns one row per normalized course ID, with each side's total row count and its number of
    rows in ``diff_text_tables``.
    """
    return tables.diff_by_group(
        _read_post_exports(spark, data_dir, detect_html=True), "orgunitid"
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post column's distinct count on both sides, as a quick check before a diff.

    Counts raw text values, excluding missing ones. The standard error is below 1%.
    """
    return tables.estimate_distinct_counts(_read_post_exports(spark, data_dir))


def pair_similar_diff_rows(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Match the two versions of each edited post in the keyless diff by token similarity.

    Returns every warehouse/hub row pair whose column-qualified word tokens have a Jaccard index of
    at least ``threshold``. There are no false negatives.
    """
    return tables.pair_similar_rows(_read_post_exports(spark, data_dir), threshold)


def diff_by_post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts missing from either side, and the changed columns of posts found on both.

    Values are compared after normalization. Rows with a missing ID are excluded, and duplicate IDs
    resolve to the last row in the file.
    """
    return keyed.diff_by_key(_read_post_exports(spark, data_dir), "postid")


def column_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post column's mismatches as formatting or value differences.

    Posts are matched on exact ID. Each pair is counted once per column, under the least severe
    ``cause`` that applies.
    """
    return keyed.classify_mismatches(_read_post_exports(spark, data_dir), "postid")


def repair_warehouse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed posts from the hub into a stored copy of the warehouse table.

    Returns one row per ID in the merged table, with its ``action``. A post that differs only in
    formatting keeps the warehouse values, and rows with a missing ID are quarantined.
    """
    return keyed.repair_export(
        _read_post_exports(spark, data_dir), "postid", Run.start(spark, "repair").folder
    )


def learn_row_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link posts with a missing ID to the other export, using rules learned from ID-matched posts.

    Returns one row per post with a missing ID, on either side. A 'linked' post includes its match's
    row number and ID, the columns it ``matched_on`` and the rule's measured ``confidence``.
    """
    return linkage.link_keyless_rows(_read_post_exports(spark, data_dir), "postid")
