"""Pairing the archives of two export folders and bringing their rows into comparable form.

``archives`` holds both folders; ``left`` names the warehouse's and ``right`` the hub's. Archives
pair up by site and exact file name.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import is_true
from mirrorhouse.functions.fields import select_fields, header_index
from mirrorhouse.functions.markup import html_to_text, looks_like_html
from mirrorhouse.functions.text import MISSING_TOKENS, fold_text, is_missing
from mirrorhouse.operators.diff import HTML_SAMPLE_ROWS
from mirrorhouse.plans.exports.rows import with_row_counts
from mirrorhouse.sources.archives import PAIR_KEY, pair_folders, unpivot_pairs
from mirrorhouse.sources.records import (
    READABLE,
    UnpackedArchives,
    inspect_archives,
    unpack_archives,
)
from mirrorhouse.workspace import stage


@dataclass(frozen=True)
class NormalizationRules:
    """Which values count as missing, and which columns lose their markup.

    ``html_columns`` are HTML on both sides, by their exact name. Any other column is on a side
    where one of the first ``html_sample_rows`` records looks like it; None searches all records.
    """

    missing_tokens: Collection[str] = MISSING_TOKENS
    html_sample_rows: int | None = HTML_SAMPLE_ROWS
    html_columns: Collection[str] = ()

    def normalize(self, text: Column, is_html: Column) -> Column:
        """The comparable form of one value."""
        blanked = F.when(is_missing(text, self.missing_tokens), "")
        return blanked.when(is_html, html_to_text(text)).otherwise(fold_text(text))


class ArchivePairs:
    """The left archives and their partners, read and counted once.

    ``pairs`` has one row per left archive: both sides' facts as ``left`` and ``right``, their
    record counts and the ``difference``, and the ``obstacle``, if any, to comparing their rows.
    For each left column, a side has its own place of it in ``places``, and a flag in ``is_html``.
    """

    def __init__(
        self,
        archives: DataFrame,
        left: str,
        right: str,
        rules: NormalizationRules = NormalizationRules(),
    ):
        self._rules = rules
        self._unpacked = unpack_archives(
            select_compared_archives(archives, left, right)
        )
        html = _detect_html_column_indices(self._unpacked, rules.html_sample_rows)
        files = with_row_counts(self._unpacked).join(html, "file_id", "left")
        rows_edw = F.col("left.compared_rows")
        rows_dhub = F.col("right.compared_rows")
        counts = {
            "rows_edw": rows_edw,
            "rows_dhub": rows_dhub,
            "difference": rows_edw - rows_dhub,
        }
        pairs = pair_folders(files, left, right, "left")
        sides = {
            side: _align_side(side, rules.html_columns) for side in ("left", "right")
        }
        self.pairs = stage(
            pairs.withColumns({**counts, "obstacle": _incomparable_reason(), **sides})
        )

    def normalized_rows(self, wanted: Column | bool = True) -> DataFrame:
        """Both sides' rows as comparable ``field_values``, in the left side's column order.

        Covers the ``wanted`` pairs that have no obstacle.
        """
        facts = [
            f"side.{name}" for name in ("file_id", "block_count", "places", "is_html")
        ]
        comparable = unpivot_pairs(self.pairs.filter(F.isnull("obstacle") & wanted))
        records = self._unpacked.records(
            comparable.select(*PAIR_KEY, "is_left", *facts)
        )
        values = F.zip_with(
            select_fields(F.col("fields"), F.col("places")),
            "is_html",
            self._rules.normalize,
        )
        return records.select(*PAIR_KEY, "is_left", values.alias("field_values"))


def select_compared_archives(archives: DataFrame, left: str, right: str) -> DataFrame:
    """The archives that a comparison reads: the left ones and their namesakes on the right."""
    # Staging measures the names. If they are few, the archives' bytes aren't shuffled to meet them.
    names = stage(archives.filter(F.col("folder") == left).select(PAIR_KEY))
    return archives.filter(F.col("folder").isin(left, right)).join(
        names, PAIR_KEY, "left_semi"
    )


def check_pairs(archives: DataFrame, left: str, right: str) -> DataFrame:
    """Which archives have a partner, and how the two headers differ where both are readable."""
    headers = inspect_archives(archives).select(*PAIR_KEY, "folder", "header")
    presence = F.when(F.isnull("left"), "dhub_only").when(F.isnull("right"), "edw_only")
    edw = F.col("left.header")
    dhub = F.col("right.header")
    return pair_folders(headers, left, right, "full").select(
        *PAIR_KEY,
        presence.otherwise("both").alias("presence"),
        F.array_except(edw, dhub).alias("missing_columns"),
        F.array_except(dhub, edw).alias("extra_columns"),
        (F.array_intersect(edw, dhub) != F.array_intersect(dhub, edw)).alias(
            "reordered"
        ),
    )


def estimate_overlap(archives: DataFrame, left: str, right: str) -> DataFrame:
    """The share of each comparable pair's distinct rows that are on both sides.

    Only theta sketches are shuffled, not rows. The standard error is below 0.01.
    """
    paired = ArchivePairs(archives, left, right)
    hashes = paired.normalized_rows().withColumn("row", F.xxhash64("field_values"))
    sketches = hashes.groupBy(PAIR_KEY).agg(
        F.theta_sketch_agg(F.when(F.col("is_left"), F.col("row"))).alias("edw"),
        F.theta_sketch_agg(F.when(~F.col("is_left"), F.col("row"))).alias("dhub"),
    )
    # Measuring the intersection on the union's own sample makes equal sets give exactly 1.
    either = F.theta_union("edw", "dhub")
    both = F.theta_intersection(either, F.theta_intersection("edw", "dhub"))
    overlap = F.theta_sketch_estimate(both) / F.theta_sketch_estimate(either)
    comparable = paired.pairs.filter("obstacle IS NULL").select(PAIR_KEY)
    overlaps = sketches.select(*PAIR_KEY, overlap.alias("overlap"))
    return comparable.join(overlaps, PAIR_KEY, "left").fillna({"overlap": 1.0})


def _incomparable_reason() -> Column:
    edw = F.col("left.status")
    dhub = F.col("right.status")
    return (
        F.when(edw != READABLE, F.concat(F.lit("edw_"), edw))
        .when(F.isnull("right"), "dhub_absent")
        .when(dhub != READABLE, F.concat(F.lit("dhub_"), dhub))
        .when(
            F.size(F.array_except("left.header", "right.header")) > 0,
            "dhub_lacks_columns",
        )
    )


def _detect_html_column_indices(
    unpacked: UnpackedArchives, sample_rows: int | None
) -> DataFrame:
    """The files that have HTML in their first records, with the ``html_places`` of its columns."""
    sample = (unpacked if sample_rows is None else unpacked.head(sample_rows)).records()
    cells = sample.select("file_id", F.posexplode("fields").alias("place", "text"))
    flagged = cells.filter(looks_like_html(F.col("text"))).groupBy("file_id")
    return flagged.agg(F.collect_set("place").alias("html_places"))


def _align_side(side: str, html_columns: Collection[str]) -> Column:
    """A side's struct with ``places`` and ``is_html`` added."""
    header = F.col(f"{side}.header")

    def place_on_side(name: Column, left_place: Column) -> Column:
        """The second column of a name goes to the side's second, if it has one."""
        earlier = F.filter(
            F.slice("left.header", 1, left_place), lambda other: other == name
        )
        namesakes = F.transform(
            header, lambda other, place: F.when(other == name, place)
        )
        return F.coalesce(
            F.get(F.array_compact(namesakes), F.size(earlier)),
            header_index(name, header),
        )

    def is_html(name: Column, place: Column) -> Column:
        return name.isin(*html_columns) | is_true(
            F.array_contains(f"{side}.html_places", place)
        )

    places = F.transform(
        "left.header", place_on_side if side == "right" else lambda _, at: at
    )
    flags = F.zip_with("left.header", places, is_html)
    return F.col(side).withField("places", places).withField("is_html", flags)
