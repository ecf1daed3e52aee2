"""Find a mirror's unused table folders and reclaim their storage.

A folder becomes unused when its table is *replaced* or *dropped*, or when it is *abandoned* by a
run that was interrupted before publishing. Readers may still be scanning it, so it expires only
after a retention period. Cleanup must not run concurrently with any job that modifies the mirror.

Only folders written by the current process are deleted. Expired folders from earlier runs are
reported for the storage administrator to remove.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.plans.mirror.store import RUN_ID, Mirror
from mirrorhouse.sinks.typed_tables import count_stored_rows
from mirrorhouse.sources.archives import list_subfolders
from mirrorhouse.tasks import expand_rows
from mirrorhouse.workspace import stage, staged_result

# Matches folders created by loads. Other folders aren't managed by the library and are ignored.
_LOAD_FOLDER_PATTERN = re.compile("[0-9a-f]{12,}-[0-9a-f]{32}")


def get_load_history(mirror: Mirror) -> DataFrame:
    """Return every published load with its ``location``, ``state`` and ``unused_since``."""
    publish_times = mirror.manifest.published_at()
    version = F.regexp_extract("_metadata.file_path", r"/(\d+)-[^/]+/[^/]+$", 1).cast(
        "int"
    )
    history = mirror.manifest.read_versions(*publish_times).withColumn(
        "version", version
    )
    archive_key = ["site", "stored.folder", "file_name"]
    loads = (
        history.filter("stored IS NOT NULL")
        .groupBy(*archive_key, "stored.location")
        .agg(
            F.max("table_name").alias("table_name"),
            (F.max("version") + 1).alias("version"),
        )
    )
    removals = history.filter("action = 'removed'").select(
        "site", "file_name", "version", "action"
    )
    publish_time_map = F.create_map(
        *(F.lit(item) for v, ts in publish_times.items() for item in (v.number, ts))
    )
    unused_since = F.try_element_at(
        publish_time_map.cast("map<int, timestamp>"), "version"
    )
    state = F.when(unused_since.isNull(), "current").when(
        F.isnull("action"), "replaced"
    )
    return loads.join(removals, ["site", "file_name", "version"], "left").select(
        "site",
        "folder",
        "file_name",
        "table_name",
        "location",
        state.otherwise("dropped").alias("state"),
        unused_since.alias("unused_since"),
    )


def find_expired_folders(mirror: Mirror, retention: timedelta) -> DataFrame:
    """Return the ``path``, ``state`` and ``unused_since`` of folders unused for ``retention``."""
    sites = list_subfolders(mirror.spark, f"{mirror.root}/tables")
    load_folders = expand_rows(
        sites, _list_load_folders, [], "location string, written_at timestamp", 1024
    )
    folder_states = load_folders.join(
        get_load_history(mirror), "location", "left"
    ).select(
        F.concat_ws("/", F.lit(mirror.root), "location").alias("path"),
        F.coalesce("state", F.lit("abandoned")).alias("state"),
        F.coalesce("unused_since", "written_at").alias("unused_since"),
    )
    has_expired = F.col("unused_since") <= datetime.now(UTC) - retention
    return folder_states.filter((F.col("state") != "current") & has_expired)


@staged_result
def clean_up(mirror: Mirror, retention: timedelta = timedelta(days=7)) -> DataFrame:
    """Delete this run's expired folders and return all expired folders with a ``deleted`` flag."""
    expired = stage(find_expired_folders(mirror, retention))
    return expand_rows(
        expired,
        partial(_delete_load_folder, run_id=RUN_ID),
        expired.columns,
        "deleted boolean",
    )


def with_stored_row_counts(
    mirror: Mirror, loads: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with the number of rows stored at each ``location``, or 0 if it was deleted."""
    root = mirror.root

    def count_rows(load: dict) -> list[dict]:
        return [
            {
                output_column: count_stored_rows(
                    storage.list_parts(f"{root}/{load['location']}")
                )
            }
        ]

    return expand_rows(
        loads, count_rows, loads.columns, f"{output_column} bigint", batch_rows=1024
    )


def _list_load_folders(site: dict) -> Iterator[dict]:
    for table_folder in storage.list_folders(site["path"]):
        for load_folder in filter(
            _LOAD_FOLDER_PATTERN.fullmatch,
            storage.list_folders(f"{site['path']}/{table_folder}"),
        ):
            files = storage.list_files(f"{site['path']}/{table_folder}/{load_folder}")
            yield {
                "location": f"tables/{site['name']}/{table_folder}/{load_folder}",
                "written_at": max(
                    (f.mtime for f in files), default=datetime.fromtimestamp(0, UTC)
                ),
            }


def _delete_load_folder(folder: dict, run_id: str) -> list[dict]:
    is_from_current_run = folder["path"].rpartition("/")[2].startswith(run_id)
    if is_from_current_run and storage.exists(folder["path"]):
        storage.remove_folder(folder["path"])
    return [{"deleted": is_from_current_run}]
