"""Build and refresh a mirror from archives, batching all sites into a few Spark jobs.

``archives`` holds one export folder per site. A run reports one ``action`` per archive:

- ``removed``: the archive no longer exists, so its table was dropped.
- ``bad_name``, ``unreadable``, ``no_csv``: the archive can't be loaded; any existing table is kept.
- ``new``, ``changed``, ``table_missing``, ``rebuilt``: the table was loaded.
- ``skipped``: the archive is unchanged since its table was loaded.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.columns import is_true
from mirrorhouse.functions.names import is_archive, subfolder_path
from mirrorhouse.functions.times import run_stamp
from mirrorhouse.operators.inference import infer_schemas
from mirrorhouse.plans.exports.dialects import with_dialects
from mirrorhouse.plans.exports.inventory import build_inventory
from mirrorhouse.plans.mirror.store import Mirror, generate_location, build_stored_entry
from mirrorhouse.sinks.csv import write_many_csvs
from mirrorhouse.sinks.typed_tables import write_blocks
from mirrorhouse.sinks.versions import Version
from mirrorhouse.sources.archives import DEFAULT_SITE, PAIR_KEY, list_archives
from mirrorhouse.sources.records import UnpackedArchives, unpack_archives
from mirrorhouse.workspace import scratch_space, stage

LOAD_ACTIONS = ("new", "changed", "table_missing", "rebuilt")


def build_from_folder(
    spark: SparkSession,
    folders: str | Mapping[str, str],
    root: str,
    detect_dialect: bool = False,
) -> DataFrame:
    """``build`` the mirror at ``root`` from a folder of ZIP files, or from one folder per site."""
    return build(Mirror(spark, root), list_archives(spark, folders), detect_dialect)


def refresh_from_folder(
    spark: SparkSession,
    folders: str | Mapping[str, str],
    root: str,
    detect_dialect: bool = False,
) -> DataFrame:
    """``refresh`` the mirror at ``root`` from a folder of ZIP files, or from one folder per site.

    Sites without a folder are left unchanged.
    """
    sites = list(folders) if isinstance(folders, Mapping) else [DEFAULT_SITE]
    return refresh(
        Mirror(spark, root), list_archives(spark, folders), sites, detect_dialect
    )


def build(
    mirror: Mirror, archives: DataFrame, detect_dialect: bool = False
) -> DataFrame:
    """Load every archive, even if unchanged, without modifying any other tables.

    Returns each archive's ``status`` and, if that is 'loaded', its table's row count and schema.
    """
    version = draft_refresh(
        mirror, archives, sites=[], rebuild=True, detect_dialect=detect_dialect
    )
    mirror.manifest.publish(version)
    loaded_metadata = F.when(_is_load_action(), F.col("stored"))
    return _read_run_results(mirror, version).select(
        *PAIR_KEY,
        "table_name",
        F.when(_is_load_action(), "loaded").otherwise(F.col("action")).alias("status"),
        *(
            loaded_metadata[field].alias(field)
            for field in ("row_count", "column_names", "column_types")
        ),
    )


def refresh(
    mirror: Mirror,
    archives: DataFrame,
    sites: Collection[str] | None = None,
    detect_dialect: bool = False,
) -> DataFrame:
    """Load new and changed archives, reload missing tables, and drop tables of removed archives.

    Removals are detected only in ``sites`` (all sites by default). Returns each archive's
    ``action``, ``old_rows``, ``new_rows`` and, if loaded, ``row_change``. With ``detect_dialect``,
    loaded archives may use any delimiter or quote character and may omit the header.
    """
    version = draft_refresh(mirror, archives, sites, detect_dialect=detect_dialect)
    mirror.manifest.publish(version)
    return _read_run_results(mirror, version).select(
        *PAIR_KEY,
        "table_name",
        "action",
        "old_rows",
        F.col("stored.row_count").alias("new_rows"),
        F.when(_is_load_action(), F.col("stored.row_count") - F.col("old_rows")).alias(
            "row_change"
        ),
    )


@scratch_space()
def draft_refresh(
    mirror: Mirror,
    archives: DataFrame,
    sites: Collection[str] | None = None,
    rebuild: bool = False,
    detect_dialect: bool = False,
) -> Version:
    """Write a refresh's tables and draft manifest. Readers see no changes until it is published."""
    version_number = mirror.manifest.next_number()
    plan = stage(_plan(mirror, archives, sites, rebuild))
    pending_loads = plan.filter(_is_load_action()).select(
        *PAIR_KEY, "table_name", F.col("seen_md5").alias("md5")
    )
    if version_number > 0 and pending_loads.isEmpty():
        return mirror.manifest.draft(plan, version_number)
    archives_to_load = archives.join(pending_loads, PAIR_KEY)
    unpacked = unpack_for_loading(
        with_dialects(archives_to_load) if detect_dialect else archives_to_load
    )

    loaded_tables = load_tables(mirror, unpacked)
    load_results = loaded_tables.select(
        *PAIR_KEY, build_stored_entry(loaded_tables.columns).alias("fresh")
    ).unionByName(
        unpacked.rejected.selectExpr(*PAIR_KEY, "status AS failure"),
        allowMissingColumns=True,
    )
    processed_entries = (
        plan.filter("action IS NOT NULL")
        .join(load_results, PAIR_KEY, "left")
        .withColumn("stored", F.coalesce("fresh", "stored"))
        .withColumn("action", F.coalesce("failure", "action"))
    )
    # A loaded archive replaces any out-of-scope table with the same site and table name.
    out_of_scope_entries = plan.filter("action IS NULL").join(
        unpacked.readable, ["site", "table_name"], "left_anti"
    )
    return mirror.manifest.draft(
        processed_entries.select(plan.columns).unionByName(out_of_scope_entries),
        version_number,
    )


def unpack_for_loading(archives: DataFrame) -> UnpackedArchives:
    """Unpack archives that have a ``table_name`` and ``md5``, keeping the manifest metadata."""
    return unpack_archives(archives, keep=["table_name", "md5", "modified_at"])


def load_tables(
    mirror: Mirror, unpacked: UnpackedArchives, files: DataFrame | None = None
) -> DataFrame:
    """Write a table for each readable archive, or only for ``files``, and return its metadata."""
    files_with_locations = (unpacked.readable if files is None else files).withColumn(
        "location", generate_location(F.col("site"), F.col("file_name"))
    )
    tables = infer_schemas(files_with_locations, unpacked.well_formed(files))
    fields = unpacked.well_formed_fields()
    return write_blocks(tables, unpacked.blocks, fields, mirror.root, mirror.part_size)


def _plan(
    mirror: Mirror, archives: DataFrame, sites: Collection[str] | None, rebuild: bool
) -> DataFrame:
    """Plan the next manifest, assuming every load succeeds. Reads only checksums, not records."""
    archive_metadata = F.struct("table_name", "md5", "name_ok").alias("found")
    inventory = build_inventory(archives).select(*PAIR_KEY, archive_metadata)
    in_scope = F.lit(True) if sites is None else F.col("site").isin(*sites)
    action = (
        F.when(
            F.isnull("found"),
            F.when(in_scope & is_archive(F.col("file_name")), "removed"),
        )
        .when(~F.col("found.name_ok"), "bad_name")
        .when(F.isnull("table_name"), "new")
        .when(F.col("found.md5") != F.coalesce("stored.md5", "seen_md5"), "changed")
        .when(F.isnull("stored"), "table_missing")
        .otherwise("rebuilt" if rebuild else "skipped")
    )
    valid_name = F.when(F.col("found.name_ok"), F.col("found.table_name"))
    entries = mirror.verified_entries().join(inventory, PAIR_KEY, "full")
    return entries.withColumn("action", action).select(
        *PAIR_KEY,
        F.coalesce(valid_name, "table_name", "found.table_name").alias("table_name"),
        F.coalesce("found.md5", "seen_md5").alias("seen_md5"),
        F.when(~F.col("action").eqNullSafe("removed"), F.col("stored")).alias("stored"),
        "action",
        F.zeroifnull("saved_rows").alias("old_rows"),
    )


def _is_load_action() -> Column:
    return F.col("action").isin(*LOAD_ACTIONS)


def _read_run_results(mirror: Mirror, version: Version) -> DataFrame:
    return mirror.manifest.read_versions(version).filter("action IS NOT NULL")


def report_row_counts(
    mirror: Mirror,
    folder: str,
    stamp: str | None = None,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Write ``{folder}/{site}/row_counts_{stamp}.csv`` from the manifest, without table scans.

    Every site in the mirror or in ``sites`` gets a file, even if it contains only the header.
    Returns each table's ``row_count`` and whether the last run ``reloaded`` it.
    """
    entries = mirror.manifest.read()
    row_counts = entries.filter("stored IS NOT NULL").select(
        "site",
        "table_name",
        "stored.row_count",
        is_true(_is_load_action()).alias("reloaded"),
    )
    if sites is not None:
        entries = entries.unionByName(
            sites.select("site").distinct(), allowMissingColumns=True
        )
    fields = F.array("table_name", F.col("stored.row_count").cast("string"))
    csv_rows = entries.select(
        subfolder_path(storage.qualify_path(mirror.spark, folder), "site").alias(
            "folder"
        ),
        F.lit(f"row_counts_{stamp or run_stamp()}.csv").alias("name"),
        F.lit(["Table", "Row_Count"]).alias("header"),
        F.col("table_name").alias("position"),
        F.when(F.isnotnull("stored"), fields).alias("fields"),
    )
    write_many_csvs(csv_rows)
    return row_counts
