"""Incremental batch storage: a commit log, and tables bucketed and sorted by a key.

Data is written under a unique name and becomes visible only when a commit references it, so an
interrupted job leaves the committed state unchanged. Each folder supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse import storage
from mirrorhouse.session import get_parallelism, temporary_settings
from mirrorhouse.workspace import SHUFFLE_CLEANUP_CONF

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


class CommitLog:
    """A log of numbered JSON commits under ``folder``. The latest holds the current ``state``."""

    def __init__(self, spark: SparkSession, folder: str, **initial_state):
        self.folder = storage.qualify_path(spark, folder)
        self._initial = {"batches": [], **initial_state}

    def state(self) -> dict:
        """Return the latest committed state. ``batches`` lists all batch ids in commit order."""
        files = storage.list_files(f"{self.folder}/commits")
        commit_files = [entry.base_name for entry in files if entry.extension == "json"]
        if not commit_files:
            return self._initial
        with storage.open_file(f"{self.folder}/commits/{commit_files[-1]}") as stream:
            return json.loads(stream.read())

    def commit(self, base_state: dict, batch_id: str, **updates) -> None:
        """Commit a batch on top of ``base_state``. Raise ``RuntimeError`` on a write conflict."""
        path = f"{self.folder}/commits/{len(base_state['batches']):010d}.json"
        if storage.exists(path):
            raise RuntimeError(f"another writer has committed to {self.folder}")
        new_state = (
            base_state | updates | {"batches": [*base_state["batches"], batch_id]}
        )
        with storage.write_file(path) as stream:
            stream.write(json.dumps(new_state).encode())

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{name}"


def unique_table_name(prefix: str) -> str:
    """Generate a table name that is unique across write attempts."""
    return f"{prefix}_{uuid.uuid4().hex}"


def default_buckets(spark: SparkSession, per_task: int = 1) -> int:
    """Return a bucket count of ``per_task`` per shuffle partition, capped at ``MAX_BUCKETS``."""
    return min(per_task * get_parallelism(spark), MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as Parquet, bucketed and sorted by ``key``.

    Shuffles use one partition per bucket. A plan that ends in a join or aggregation on ``key``
    therefore writes one sorted file per bucket, which later joins read without a shuffle or sort.
    """
    spark = df.sparkSession
    with bucketed_join_settings(spark, buckets), _temporary_table_name(spark) as name:
        writer = df.write.format("parquet").options(path=path, compression="zstd")
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read ``write_bucketed`` output from any session, declaring its bucketing and sort order."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def bucketed_join_settings(spark: SparkSession, buckets: int):
    """Return a context manager that aligns shuffles with buckets and uses the stored sort order."""
    settings = {
        "spark.sql.shuffle.partitions": str(buckets),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    }
    return temporary_settings(spark, settings | SHUFFLE_CLEANUP_CONF)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog entry. The table is external, so dropping it keeps its files.
    """
    name = unique_table_name("bucketed")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
