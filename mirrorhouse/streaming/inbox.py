"""Landing directories for streaming Parquet files and replaying stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorhouse import storage
from mirrorhouse.session import configure_session


class Inbox:
    """A landing directory for incoming Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = configure_session(spark)
        self.folder = storage.qualify_path(spark, folder)
        self.schema = schema

    def stream(self, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Stream incoming rows, splitting any backlog into batches of up to ``max_batch_bytes``."""
        storage.create_folder(self.folder)
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(self.folder)

    def replay(self, df: DataFrame, num_batches: int) -> Iterator[int]:
        """Partition ``df`` into batches for a backfill, moving one into the inbox per iteration."""
        staging_dir = f"{self.folder}-waiting"
        batched_df = df.withColumn(
            "delivery", F.pmod(F.monotonically_increasing_id(), num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
        for batch_no in range(num_batches):
            for path in storage.list_parts(f"{staging_dir}/delivery={batch_no}"):
                storage.move(
                    path, f"{self.folder}/{batch_no}-{path.rpartition('/')[2]}"
                )
            yield batch_no
