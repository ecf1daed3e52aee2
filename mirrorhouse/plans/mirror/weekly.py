"""Weekly job that selects and downloads extracts, counts records and refreshes the mirror."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.times import run_stamp
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.plans.exports.inventory import count_records
from mirrorhouse.plans.extracts import listings
from mirrorhouse.plans.extracts.landing import copy_archives
from mirrorhouse.plans.mirror.refresh import refresh, report_row_counts
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.sinks.csv import export_csv
from mirrorhouse.sources.archives import ARCHIVE_KEY, PAIR_KEY, list_site_archives
from mirrorhouse.workspace import stage, staged_result

_LINK_KEY = ["site", "download_link"]


@staged_result
def download_and_refresh(
    responses: DataFrame,
    remote: DataFrame,
    exports: str,
    mirror: Mirror,
    output: str,
    stamp: str | None = None,
) -> DataFrame:
    """Download each data set's latest full extract to ``{exports}/{site}`` and refresh ``mirror``.

    ``remote`` holds the archives that download links resolve to. Each is saved under its own name,
    overwriting any existing file; links with no matching archive are skipped. The selection, the
    record counts and each site's row counts are written to ``output``. Returns one row per archive
    in the export folders after the download.
    """
    spark, stamp = mirror.spark, stamp or run_stamp()
    selection = stage(listings.select_extracts(responses))
    export_csv(
        selection.select("site", *listings.SELECTION_COLUMNS),
        output,
        "selection",
        stamp,
    )

    available_archives = remote.select(*ARCHIVE_KEY, "download_link")
    selected_archives = available_archives.join(
        selection.filter("status = 'selected'"), _LINK_KEY, "left_semi"
    )
    archives_to_download = stage(
        latest_per_key(selected_archives, _LINK_KEY, ["file_name", "folder"])
    )
    downloads = copy_archives(
        remote.join(archives_to_download, ARCHIVE_KEY, "left_semi"), exports
    )

    archives = list_site_archives(spark, exports)
    record_counts = stage(count_records(archives).drop("folder"))
    export_csv(record_counts, output, "record_counts", stamp)
    refresh_results = refresh(mirror, archives)
    report_row_counts(mirror, output, stamp, sites=responses)

    download_status = archives.join(
        downloads.selectExpr("target AS path", "md5"), "path", "left"
    )
    return (
        download_status.select(*PAIR_KEY, F.isnotnull("md5").alias("downloaded"))
        .join(record_counts.drop("csv_members"), PAIR_KEY)
        .join(refresh_results.drop("row_change"), PAIR_KEY)
    )
