"""Tables stored as an append-only log of immutable versions.

Each version is a uniquely named Parquet folder. It is committed by writing an empty marker file
with the same name, so an interrupted run leaves the previous version current. Each table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.columns import quoted

SNAPSHOT, CHANGES = "snapshot", "changes"

KEY_BUCKETS = 4096


@dataclass(frozen=True, order=True)
class Version:
    """A single write. A snapshot includes, and sorts after, the changes with the same number."""

    number: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.attempt}"


class VersionedTable:
    """A versioned table whose contents are fully replaced on each write."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.schema = schema

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return sorted(self.published_at())

    def published_at(self) -> dict[Version, datetime]:
        """Return the commit timestamp of each published version."""
        timestamps = {}
        for marker in storage.list_files(f"{self.root}/published"):
            if marker.base_name[0].isdigit():
                version_no, kind, attempt = marker.base_name.split("-")
                timestamps[Version(int(version_no), kind, attempt)] = marker.mtime
        return timestamps

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return max((version.number for version in self.versions()), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self.read_versions(*self.versions()[-1:])

    def read_versions(self, *versions: Version) -> DataFrame:
        """Read the given versions, whether or not they are published."""
        folders = [f"{self.root}/{version.name}" for version in versions]
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df if folders else df.limit(0)

    def draft(self, df: DataFrame, version_no: int, kind: str = SNAPSHOT) -> Version:
        """Write a version that readers don't see until it is published."""
        version = Version(version_no, kind, uuid.uuid4().hex[:12])
        df.write.parquet(f"{self.root}/{version.name}")
        return version

    def publish(self, version: Version) -> None:
        """Commit a draft, raising if the same or a later version is already published."""
        if any(
            (v.number, v.kind) >= (version.number, version.kind)
            for v in self.versions()
        ):
            raise RuntimeError(f"{self.root} already has version {version.number}")
        with storage.write_file(f"{self.root}/published/{version.name}"):
            pass

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by publishing ``df`` as a new snapshot."""
        self.publish(self.draft(df, self.next_number()))


class KeyedTable:
    """A merge-on-read table whose upsert and delete cost scales with change size, not table size.

    Reads merge the changes since the last snapshot. Every ``max_changes`` writes, the table is
    compacted into a new snapshot. Files are sorted by a hash bucket of the first key column, so a
    ``lookup`` of a few keys skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        self._log = VersionedTable(
            spark, root, f"{schema}, deleted boolean, key_bucket int"
        )
        self.key = list(key)
        self.max_changes = max_changes

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return self._log.next_number()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(lambda df: df)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must have at least the first key column.

        Rows are filtered before their versions are merged. If ``keys`` is staged and small, Spark
        broadcasts it, and only the matching rows are shuffled.
        """
        buckets = [
            str(bucket) for [bucket] in keys.select(self._bucket()).distinct().collect()
        ]
        bucket_filter = (
            f"key_bucket IN ({', '.join(buckets) or 'NULL'}) OR key_bucket IS NULL"
        )
        return self._merge(
            lambda df: df.filter(bucket_filter).join(keys, keys.columns, "left_semi")
        )

    def _merge(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        live_versions = self._live_versions()
        if len(live_versions) <= 1:
            latest_df = filter_rows(self._log.read_versions(*live_versions))
        else:
            version_dfs = [
                self._log.read_versions(version).withColumn("version", F.lit(index))
                for index, version in enumerate(live_versions)
            ]
            key_window = Window.partitionBy(self.key).orderBy(F.desc("version"))
            ranked_df = filter_rows(reduce(DataFrame.union, version_dfs)).withColumn(
                "version", F.row_number().over(key_window)
            )
            latest_df = ranked_df.filter("version = 1").drop("version")
        return latest_df.filter("deleted IS NOT TRUE").drop("deleted", "key_bucket")

    def apply(self, changes: DataFrame, version_no: int | None = None) -> bool:
        """Upsert ``changes`` (one row per key), deleting the keys where ``deleted`` is true.

        Returns False without writing if ``version_no`` was already applied, which makes replaying
        a streaming micro-batch idempotent.
        """
        next_version_no = self.next_number()
        version_no = next_version_no if version_no is None else version_no
        if version_no < next_version_no:
            return False
        self._write(changes, version_no, CHANGES)
        if len(self._live_versions()) > self.max_changes:
            self._write(self.read(), version_no, SNAPSHOT)
        return True

    def _write(self, df: DataFrame, version_no: int, kind: str) -> None:
        bucketed_df = df.withColumn("key_bucket", self._bucket()).sortWithinPartitions(
            "key_bucket"
        )
        self._log.publish(self._log.draft(bucketed_df, version_no, kind))

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(quoted(self.key[0])).cast("string")), F.lit(KEY_BUCKETS)
        )

    def _live_versions(self) -> list[Version]:
        versions = self._log.versions()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind == SNAPSHOT
        ]
        return versions[max(snapshot_indices, default=0) :]
