"""Resumable landing of selected extracts in each site's export folder."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.names import to_storable_name, subfolder_path
from mirrorhouse.sinks.versions import KeyedTable
from mirrorhouse.sources import zipped
from mirrorhouse.sources.archives import ARCHIVE_KEY, visit_files
from mirrorhouse.workspace import stage

_LINK_KEY = ["site", "download_link"]
_LANDED_FILE_KEY = [*_LINK_KEY, "saved_as"]
_LEDGER_SCHEMA = (
    "site string, download_link string, saved_as string, size_bytes bigint, md5 string"
)


class LandingJob:
    """Resumable job that copies each selected extract to ``{root}/{site}/{dataset}.zip``.

    ``remote_files`` holds the source files, with the archives schema plus a ``download_link``
    column. A ledger under ``root`` tracks landed files, so a new ``LandingJob`` with the same
    root resumes where the previous one stopped.
    """

    def __init__(self, selection: DataFrame, remote_files: DataFrame, root: str):
        spark = selection.sparkSession
        self._remote = remote_files
        self._root = storage.qualify_path(spark, root)
        self._plan = stage(_plan_downloads(selection, remote_files))
        self._ledger = KeyedTable(
            spark, f"{self._root}/.ledger", _LEDGER_SCHEMA, key=["site", "saved_as"]
        )

    def waves(self, num_batches: int) -> Iterator[int]:
        """Land pending files in batches, yielding after each one. Stop iterating to pause."""
        pending = self._plan.filter("file_name IS NOT NULL").join(
            self._ledger.read(), _LANDED_FILE_KEY, "left_anti"
        )
        assigned_batch = F.pmod(F.xxhash64(*_LINK_KEY), F.lit(num_batches))
        for batch_id in range(num_batches):
            self._ledger.apply(self._copy(pending.filter(assigned_batch == batch_id)))
            yield batch_id

    def finish(self, num_batches: int = 1) -> DataFrame:
        """Land all pending files and return the result of ``status``."""
        zipped.drain(self.waves(num_batches))
        return self.status()

    def status(self) -> DataFrame:
        """Return the status per site and link: 'landed', 'pending' or 'unavailable' (no source)."""
        has_landed = F.isnotnull("md5")
        status = F.when(has_landed, "landed").when(F.isnull("file_name"), "unavailable")
        return self._plan.join(self._ledger.read(), _LANDED_FILE_KEY, "left").select(
            *_LINK_KEY,
            "dataset_name",
            status.otherwise("pending").alias("status"),
            F.when(has_landed, F.col("saved_as")).alias("saved_as"),
            "size_bytes",
            "md5",
        )

    def _copy(self, downloads: DataFrame) -> DataFrame:
        target = F.concat_ws("/", subfolder_path(self._root, "site"), "saved_as")
        files = self._remote.drop("download_link").join(downloads, ARCHIVE_KEY)
        files = files.withColumn("target", target)
        landed = visit_files(
            files,
            _copy_to_target,
            "size_bytes bigint, md5 string",
            [*_LANDED_FILE_KEY, "target"],
        )
        return landed.drop("target")


def _plan_downloads(selection: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Map each selected link to its target file name and its remote source file, if any.

    The name depends only on the listed datasets, so a later extract overwrites the previous one.
    """
    stem = F.regexp_replace("dataset_name", r"^\.|[^\p{L}\p{N} _().-]", "_")
    datasets = selection.withColumns({"stem": stem, "folded": F.lower(stem)})
    # Each partition holds a site's datasets whose sanitized names collide case-insensitively.
    collision_window = Window.partitionBy("site", "folded")

    def value_if_varying(column: str) -> Column:
        has_multiple_values = F.min(column).over(collision_window) != F.max(
            column
        ).over(collision_window)
        return F.when(has_multiple_values, F.col(column))

    disambiguator = F.concat_ws(
        "\n", *map(value_if_varying, ("dataset_name", "extracts_link"))
    )
    suffix = F.md5(F.nullif(disambiguator, F.lit("")))
    saved_as = to_storable_name(
        F.concat(F.concat_ws("~", "stem", suffix), F.lit(".zip"))
    )
    links = (
        datasets.withColumn("saved_as", saved_as)
        .filter("status = 'selected'")
        .groupBy(_LINK_KEY)
        .agg(F.min(F.struct("dataset_name", "saved_as")).alias("named"))
    )
    sources = remote_files.groupBy(_LINK_KEY).agg(
        F.min(F.struct("folder", "file_name")).alias("source")
    )
    return links.join(sources, _LINK_KEY, "left").select(
        *_LINK_KEY, "named.*", "source.*"
    )


def copy_archives(archives: DataFrame, root: str) -> DataFrame:
    """Copy each archive to ``{root}/{site}/{file_name}``, skipping identical existing files."""
    folder = subfolder_path(storage.qualify_path(archives.sparkSession, root), "site")
    files = archives.withColumn(
        "target", F.concat_ws("/", folder, to_storable_name(F.col("file_name")))
    )
    copied = visit_files(
        files,
        _copy_to_target,
        "size_bytes bigint, md5 string",
        [*ARCHIVE_KEY, "target"],
    )
    return stage(copied)


def _copy_to_target(stream: BinaryIO, row: dict) -> list[dict]:
    # A previous run may have stopped after writing the file but before updating the ledger.
    if storage.exists(row["target"]):
        with zipped.StoredFile(row["target"]) as existing_file:
            existing_fingerprint = zipped.compute_fingerprint(
                zipped.iter_file_chunks(existing_file)
            )
        if existing_fingerprint == zipped.compute_fingerprint(
            zipped.iter_file_chunks(stream)
        ):
            return [existing_fingerprint]
        stream.seek(0)
    return [zipped.save(zipped.iter_file_chunks(stream), row["target"])]
