"""Parse fetched JSON listings and select the latest full extract of each dataset.

``responses`` has one row per fetched URL: ``link``, ``site``, ``kind`` ('datasets' or
'extracts'), ``fetched_at`` and ``body``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import evaluate_once
from mirrorhouse.functions.listings import (
    json_text,
    parse_listing_items,
    non_empty_json_text,
)
from mirrorhouse.functions.times import parse_time
from mirrorhouse.operators.joins import lookup_join

DEFAULT_DATASET_NAME = "Unnamed Dataset"
SELECTION_KEY = ["listing_link", "item_no"]
SELECTION_COLUMNS = [
    *SELECTION_KEY,
    "dataset_name",
    "status",
    "created_at",
    "download_link",
]

_DATASET_FIELDS = "Name variant, ExtractsLink variant"
_EXTRACT_FIELDS = "BdsType variant, CreatedDate string, DownloadLink variant"


def flatten_datasets(responses: DataFrame) -> DataFrame:
    """Return one row per listed dataset, reading from the item's ``Full`` object if present."""
    parsed_items = parse_listing_items(
        F.col("body"), f"{_DATASET_FIELDS}, Full struct<{_DATASET_FIELDS}>"
    )
    items = responses.filter("kind = 'datasets'").select(
        "link", "site", F.posexplode(parsed_items).alias("place", "item")
    )
    from_full = F.col("item.Full").isNotNull()

    def get_field(name: str) -> Column:
        value = F.when(from_full, F.col("item.Full")[name]).otherwise(
            F.col("item")[name]
        )
        return non_empty_json_text(value)

    return items.select(
        F.col("link").alias("listing_link"),
        (F.col("place") + 1).cast("bigint").alias("item_no"),
        "site",
        from_full.alias("from_full"),
        F.coalesce(get_field("Name"), F.lit(DEFAULT_DATASET_NAME)).alias(
            "dataset_name"
        ),
        get_field("ExtractsLink").alias("extracts_link"),
    )


def flatten_extracts(responses: DataFrame) -> DataFrame:
    """Return one row per extract; ``full_rank`` ranks a response's full extracts newest first."""
    items = responses.filter("kind = 'extracts'").select(
        "link",
        F.posexplode(parse_listing_items(F.col("body"), _EXTRACT_FIELDS)).alias(
            "place", "item"
        ),
    )
    extracts = items.select(
        "link",
        (F.col("place") + 1).cast("bigint").alias("item_no"),
        json_text(F.col("item.BdsType")).alias("extract_type"),
        parse_time(F.col("item.CreatedDate")).alias("created_at"),
        non_empty_json_text(F.col("item.DownloadLink")).alias("download_link"),
    )
    is_full = F.col("extract_type").eqNullSafe("Full")
    # Each window partition is bounded, because its items come from a single response body.
    recency_window = Window.partitionBy("link", is_full).orderBy(
        F.desc("created_at"), "item_no"
    )
    rank = F.row_number().over(recency_window).cast("bigint")
    return extracts.withColumn("full_rank", F.when(is_full, rank))


def get_latest_full_extracts(responses: DataFrame) -> DataFrame:
    """Return each response's latest full extract and selection status, without a shuffle.

    Invalid dates rank last and ties go to the first listed. If the latest full extract has no
    download link, there is no fallback to an older one, which would silently land stale data.
    """

    def build_candidate(item: Column, index: Column) -> Column:
        sort_key = F.struct(
            parse_time(item["CreatedDate"]).alias("created_at"),
            (-index).alias("priority"),
            non_empty_json_text(item["DownloadLink"]).alias("link"),
        )
        return F.when(item["BdsType"].cast("string") == "Full", sort_key)

    def is_newer(item: Column) -> Column:
        return parse_time(item["CreatedDate"]) > F.col("winner.created_at")

    has_link = F.isnotnull("winner.link")
    status = (
        F.when(has_link, "selected")
        .when(F.isnotnull("winner"), "no_download_link")
        .when(F.array_size("items") > 0, "no_full_extract")
        .when(F.isnotnull("items"), "no_extracts")
        .otherwise("error")
    )
    return (
        responses.withColumn(
            "items", evaluate_once(parse_listing_items(F.col("body"), _EXTRACT_FIELDS))
        )
        .withColumn(
            "winner", evaluate_once(F.array_max(F.transform("items", build_candidate)))
        )
        .select(
            F.col("link").alias("extracts_link"),
            status.alias("status"),
            F.when(has_link, F.col("winner.created_at")).alias("created_at"),
            F.col("winner.link").alias("download_link"),
            "fetched_at",
            F.array_size(F.filter("items", is_newer))
            .cast("bigint")
            .alias("newer_extracts"),
        )
    )


def join_extracts(datasets: DataFrame, latest_extracts: DataFrame) -> DataFrame:
    """Left join datasets to ``get_latest_full_extracts``; ``status`` explains unmatched rows."""
    unmatched_status = F.when(F.isnull("extracts_link"), "no_extracts_link").otherwise(
        "error"
    )
    joined = datasets.join(latest_extracts, "extracts_link", "left")
    return joined.withColumn("status", F.coalesce("status", unmatched_status))


def select_extracts(
    responses: DataFrame, names: Collection[str] | None = None
) -> DataFrame:
    """Select the latest full extract of each listed dataset, optionally filtered by exact name."""
    datasets = flatten_datasets(responses)
    if names is not None:
        datasets = datasets.filter(F.col("dataset_name").isin(*names))
    return join_extracts(datasets, get_latest_full_extracts(responses))


def find_unusable_listings(responses: DataFrame) -> DataFrame:
    """Return 'invalid' or 'empty' dataset listings, which yield no extracts for their site."""
    item_count = evaluate_once(
        F.array_size(parse_listing_items(F.col("body"), _DATASET_FIELDS))
    )
    listing_sizes = responses.filter("kind = 'datasets'").select(
        "link", "site", item_count.alias("items")
    )
    return listing_sizes.filter("items IS NULL OR items = 0").select(
        F.col("link").alias("listing_link"),
        "site",
        F.when(F.isnull("items"), "invalid").otherwise("empty").alias("problem"),
    )


def compute_freshness(selection: DataFrame, archives: DataFrame) -> DataFrame:
    """Compute each selected extract's age at fetch time and whether it exists in ``archives``."""
    existing_links = (
        archives.select("site", "download_link")
        .distinct()
        .withColumn("held", F.lit(True))
    )
    selected = selection.filter("status = 'selected'")
    age = (F.col("fetched_at") - F.col("created_at")).cast("interval second")
    return lookup_join(
        selected, existing_links, ["site", "download_link"], "left"
    ).select(
        *SELECTION_KEY,
        "site",
        "dataset_name",
        "created_at",
        F.floor(age.cast("decimal(24, 6)") / 3600).cast("bigint").alias("age_hours"),
        F.when(F.isnotnull("created_at"), F.col("newer_extracts")).alias(
            "newer_extracts"
        ),
        F.isnotnull("held").alias("already_held"),
    )
