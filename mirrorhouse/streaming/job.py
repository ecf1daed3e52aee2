"""Common streaming job support: checkpointing, persisted output and exactly-once writes.

No job sets a watermark. Exports arrive weeks late and no row may be dropped, so state is retained
indefinitely, off-heap in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mirrorhouse.session import get_unset_defaults, get_parallelism, temporary_settings
from mirrorhouse.sinks.versions import KeyedTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """Named stream writers with their checkpoints under ``folder``; ``result`` reads the output.

    A job recreated with the same ``folder`` resumes from its checkpoints.
    """

    spark: SparkSession
    folder: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job, forwarding keyword arguments to ``DataStreamWriter.trigger``."""
        # Streaming doesn't coalesce shuffle partitions, so default to the cluster's parallelism.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with temporary_settings(
            self.spark,
            shuffle_conf | get_unset_defaults(self.spark, STATE_STORE_SETTINGS),
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers.items()
            ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet append writer. The sink's metadata log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def create_upsert_job(
    changes: DataFrame,
    key_cols: Sequence[str],
    folder: str,
    **other_writers: DataStreamWriter,
) -> StreamingJob:
    """Create a job that upserts a streaming aggregate's changed keys into ``{folder}/table``."""
    spark = changes.sparkSession
    table = KeyedTable(
        spark, f"{folder}/table", changes.drop("deleted").schema.toDDL(), key_cols
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_df, batch_id):
            # The batch was already applied, but the state store commits only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = changes.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingJob(spark, folder, {"table": writer, **other_writers}, table.read)
