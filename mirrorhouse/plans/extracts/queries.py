"""Queries over ``api_responses``, the listings fetched from each site."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.plans.extracts import listings
from mirrorhouse.plans.extracts.landing import LandingJob
from mirrorhouse.plans.runs import Run
from mirrorhouse.sources.tables import CURRENT, read_archives, read_table

# Platform names of the datasets required for course reporting.
CORE_DATASETS = (
    "Content Objects",
    "Content User Progress",
    "Assignment Submissions",
    "Assignment Summary",
    "Quiz Attempts",
    "Quiz Objects",
    "Discussion Posts",
    "Discussion Topics",
    "Grade Objects",
    "Grade Results",
    "Course Access",
    "Course Access Log",
    "Organizational Units",
    "Users",
    "User Enrollments",
)


def flatten_dataset_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog of the datasets each site lists, regardless of its JSON envelope.

    One row per listing and ``item_no``. Missing listings and invalid JSON produce no rows.
    """
    return listings.flatten_datasets(read_table(spark, data_dir, "api_responses"))


def flatten_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed extracts, with each listing's full extracts ranked newest first.

    One row per listing and ``item_no``. ``created_at`` is in UTC, and null for an invalid date;
    such extracts rank last.
    """
    return listings.flatten_extracts(read_table(spark, data_dir, "api_responses"))


def select_latest_full_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest full extract of each dataset, or report why none is available.

    One row per listed dataset. ``status`` is 'selected' or the first applicable failure reason:
    'no_extracts_link', 'error' (no usable response), 'no_extracts', 'no_full_extract' or
    'no_download_link'. Listings that are invalid or empty are exported as ``unusable_listings``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    Run.start(spark, "selection").export(
        listings.find_unusable_listings(responses), "unusable_listings"
    )
    return listings.select_extracts(responses).select(listings.SELECTION_COLUMNS)


def select_listed_full_extracts(
    spark: SparkSession, data_dir: str, names: Collection[str] = CORE_DATASETS
) -> DataFrame:
    """Select the latest full extract of each dataset on an allow-list.

    Returns the rows of ``select_latest_full_extracts`` whose name exactly matches one of ``names``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return listings.select_extracts(responses, names).select(listings.SELECTION_COLUMNS)


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each selected extract's age and whether it is already in the current export.

    ``age_hours`` is the time from the extract's creation to the fetch of its listing.
    ``newer_extracts`` counts later extracts in that listing, including differential extracts.
    """
    selection = listings.select_extracts(read_table(spark, data_dir, "api_responses"))
    return listings.compute_freshness(
        selection, read_archives(spark, data_dir, CURRENT)
    )


def land_selected_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every selected extract in its site's folder, pausing halfway and resuming.

    Download links are resolved against ``export_files``. Returns one row per site and link, with
    the name, size and MD5 of the landed file, or a ``status`` of 'unavailable'.
    """
    job = LandingJob(
        listings.select_extracts(read_table(spark, data_dir, "api_responses")),
        read_table(spark, data_dir, "export_files"),
        Run.start(spark, "landing").folder,
    )
    next(job.waves(2))
    return job.finish()
