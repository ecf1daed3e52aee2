"""Streaming jobs that ingest listings and archives downloaded from the platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.names import is_archive, table_name
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.plans.extracts import listings
from mirrorhouse.plans.mirror.refresh import load_tables, unpack_for_loading
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.sinks.versions import KeyedTable
from mirrorhouse.sources.archives import ARCHIVE_KEY, PAIR_KEY
from mirrorhouse.streaming.job import StreamingJob
from mirrorhouse.workspace import scratch_space, stage

_LATEST_EXTRACT_SCHEMA = "extracts_link string, status string, created_at timestamp_ntz, download_link string"
_DATASET_COLUMNS = [*listings.SELECTION_KEY, "dataset_name", "extracts_link"]
_EXTRACTS_LINK_INDEX_SCHEMA = (
    "extracts_link string, listing_link string, item_no bigint"
)
_SELECTION_SCHEMA = f"listing_link string, item_no bigint, dataset_name string, {_LATEST_EXTRACT_SCHEMA}"
_REJECTED_SCHEMA = (
    "site string, folder string, file_name string, md5 string, status string"
)


def latest_full_extracts(responses: DataFrame, folder: str) -> StreamingJob:
    """Maintain each dataset's latest full extract in ``{folder}/table`` from API responses.

    A listing and the extracts it references may arrive in either order and with any delay, so the
    job also stores each response's latest full extract and an index of the datasets that reference
    it. Each micro-batch looks up and upserts only the affected datasets.
    """
    spark = responses.sparkSession
    key = listings.SELECTION_KEY
    extracts = KeyedTable(
        spark, f"{folder}/offers", _LATEST_EXTRACT_SCHEMA, ["extracts_link"]
    )
    link_index = KeyedTable(
        spark,
        f"{folder}/pointers",
        _EXTRACTS_LINK_INDEX_SCHEMA,
        ["extracts_link", *key],
    )
    selection = KeyedTable(spark, f"{folder}/table", _SELECTION_SCHEMA, key)

    @scratch_space()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_extracts = listings.get_latest_full_extracts(batch_df).drop(
            "fetched_at", "newer_extracts"
        )
        extracts.apply(new_extracts, batch_id)
        new_datasets = listings.flatten_datasets(batch_df).select(_DATASET_COLUMNS)
        link_index.apply(new_datasets.select(link_index.key).dropna(), batch_id)

        links = stage(batch_df.selectExpr("link AS extracts_link"))
        listing_links = links.toDF("listing_link")
        dependents = link_index.lookup(links).join(
            listing_links, "listing_link", "left_anti"
        )
        existing_datasets = selection.lookup(stage(dependents.select(key))).select(
            _DATASET_COLUMNS
        )
        affected_datasets = stage(new_datasets.union(existing_datasets))
        matched_extracts = extracts.lookup(affected_datasets.select("extracts_link"))
        selection.apply(
            listings.join_extracts(affected_datasets, matched_extracts), batch_id
        )

    def read_result() -> DataFrame:
        return selection.read().select(listings.SELECTION_COLUMNS)

    writer = responses.writeStream.foreachBatch(upsert_batch)
    return StreamingJob(spark, folder, {"table": writer}, read_result)


def create_archive_load_job(
    files: DataFrame, mirror: Mirror, export_folders: list[str], folder: str
) -> StreamingJob:
    """Create a job that loads the latest archive versions from ``export_folders`` into ``mirror``.

    ``files`` must include the archives' ``content``. A table is replaced only by a readable version
    with a later ``modified_at``, with ties going to the later entry of ``export_folders``. This
    also makes batch replays idempotent. Versions that fail to load are recorded in
    ``{folder}/rejected``.
    """
    spark = mirror.spark
    rejected = KeyedTable(
        spark, f"{folder}/rejected", _REJECTED_SCHEMA, [*ARCHIVE_KEY, "md5"]
    )
    version = F.struct(
        "modified_at", F.array_position(F.lit(export_folders), F.col("folder")), "md5"
    )

    @scratch_space()
    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_cols = {
            "md5": F.md5("content"),
            "table_name": table_name(F.col("file_name")),
        }
        unpacked = unpack_for_loading(batch_df.withColumns(metadata_cols))
        rejected.apply(
            unpacked.rejected.select(*rejected.key, "status").distinct(), batch_id
        )

        incoming = latest_per_key(
            unpacked.readable.withColumn("age", version), PAIR_KEY, ["age"]
        )
        existing = mirror.tables().select(*PAIR_KEY, version.alias("held"))
        updates = stage(
            incoming.join(existing, PAIR_KEY, "left").filter(
                "held IS NULL OR age > held"
            )
        )
        if not updates.isEmpty():
            loaded = stage(load_tables(mirror, unpacked, updates.drop("age", "held")))
            mirror.publish_files(loaded.withColumn("seen_md5", F.col("md5")))

    def read_result() -> DataFrame:
        tables = mirror.verified_entries(recount=True).filter("stored IS NOT NULL")
        return tables.select(
            *PAIR_KEY, "stored.folder", "stored.md5", "stored.row_count"
        )

    archives = files.filter(
        is_archive(F.col("file_name")) & F.col("folder").isin(export_folders)
    )
    return StreamingJob(
        spark,
        folder,
        {"mirror": archives.writeStream.foreachBatch(load_batch)},
        read_result,
    )
