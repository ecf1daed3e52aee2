"""Mirror storage: Parquet tables and a manifest that tracks their current versions.

::

    {root}/tables/site={site}/{table}/{load}/part-*.parquet
    {root}/manifest/

Every load writes a new folder, and publishing a manifest switches all tables atomically, so readers
never see a partially updated table. Dropping a table removes it from the manifest. Its folder is
retained for active readers until ``cleanup`` finds that it has expired.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.columns import quoted
from mirrorhouse.functions.names import table_name, to_folder_name
from mirrorhouse.session import configure_session
from mirrorhouse.sinks.typed_tables import (
    PART_TEXT_SIZE,
    count_stored_rows,
    get_folder_stats,
)
from mirrorhouse.sinks.versions import VersionedTable
from mirrorhouse.sources.archives import DEFAULT_SITE
from mirrorhouse.tasks import expand_rows

# Name prefix for every load folder written by the current process.
RUN_ID = uuid.uuid4().hex[:16]

# Metadata for a stored table and its source archive.
_STORED_FIELDS = {
    "location": "string",
    "part_count": "bigint",
    "byte_count": "bigint",
    "row_count": "bigint",
    "column_names": "array<string>",
    "column_types": "array<string>",
    "value_counts": "array<bigint>",
    "md5": "string",
    "folder": "string",
    "modified_at": "timestamp_ntz",
}
_STORED_TYPE = "struct<{}>".format(", ".join(map(" ".join, _STORED_FIELDS.items())))

# One row per tracked archive or table with no source archive, including the last run's action.
MANIFEST_SCHEMA = (
    "site string, file_name string, table_name string, seen_md5 string,"
    f" stored {_STORED_TYPE}, action string, old_rows bigint"
)
ENTRY_COLUMNS = ["site", "file_name", "table_name", "seen_md5", "stored"]


def build_stored_entry(columns: Sequence[str]) -> Column:
    """Build the manifest's ``stored`` struct from matching ``columns``; other fields are null."""
    fields = [
        F.col(name) if name in columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in _STORED_FIELDS.items()
    ]
    return F.struct(*fields).alias("stored")


def generate_location(site: Column, name: Column) -> Column:
    """Generate a unique folder path, relative to the mirror root, for a file or table ``name``."""
    truncated_name = F.substring(table_name(name), 1, 100)
    template = f"tables/site=%s/%s/{RUN_ID}{uuid.uuid4().hex[:12]}-%s"
    return F.format_string(
        template, to_folder_name(site), to_folder_name(truncated_name), F.md5(name)
    )


class Mirror:
    """Table store for any number of sites under one ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, part_size: int = PART_TEXT_SIZE):
        self.spark = configure_session(spark)
        self.root = storage.qualify_path(spark, root)
        self.part_size = part_size
        self.manifest = VersionedTable(spark, f"{self.root}/manifest", MANIFEST_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the manifest entries for currently tracked archives and tables."""
        return (
            self.manifest.read()
            .filter("action IS DISTINCT FROM 'removed'")
            .select(ENTRY_COLUMNS)
        )

    def tables(self) -> DataFrame:
        """Return the site, name, source archive, location, size and schema of each current table."""
        stored_entries = self.entries().filter("stored IS NOT NULL")
        return stored_entries.select("site", "table_name", "file_name", "stored.*")

    def verified_entries(self, recount: bool = False) -> DataFrame:
        """Return ``entries`` after verifying them against storage on the executors.

        ``stored`` is set to null if a table's file count or total size differs from the manifest,
        and ``saved_rows`` keeps its last known row count. Rows are counted from the files when no
        count was saved, or for all tables if ``recount`` is set.
        """
        entries = self.entries()
        if not self.manifest.versions():
            return entries.withColumn("saved_rows", F.col("stored.row_count"))
        return expand_rows(
            entries,
            partial(_verify_manifest_entry, root=self.root, recount=recount),
            keep=ENTRY_COLUMNS[:-1],
            schema=f"stored {_STORED_TYPE}, saved_rows bigint",
            batch_rows=1024,
        )

    def table(self, name: str, site: str = DEFAULT_SITE) -> DataFrame:
        """Read a table by its table name or source archive name."""
        matches_name = (F.col("table_name") == name) | (F.col("file_name") == name)
        matches = (
            self.tables()
            .filter(matches_name & (F.col("site") == site))
            .select("location")
            .take(2)
        )
        if len(matches) != 1:
            raise LookupError(
                f"site {site!r} has {'several' if matches else 'no'} tables {name!r}"
            )
        return self.spark.read.parquet(f"{self.root}/{matches[0].location}")

    def table_names(self, site: str = DEFAULT_SITE) -> list[str]:
        """Return a site's table names in sorted order."""
        names = self.tables().filter(F.col("site") == site).select("table_name")
        return sorted(row.table_name for row in names.collect())

    def create_views(self, site: str = DEFAULT_SITE) -> None:
        """Register the current snapshot of a site's tables as temporary views for ``spark.sql``."""
        for name in filter(None, self.table_names(site)):
            self.table(name, site).createOrReplaceTempView(quoted(name))

    def replace_table(self, df: DataFrame, name: str, site: str = DEFAULT_SITE) -> None:
        """Store a DataFrame as a table. Refreshes keep it unless an archive maps to its name."""
        location = (
            self.spark.range(1)
            .select(generate_location(F.lit(site), F.lit(name)))
            .first()[0]
        )
        folder = f"{self.root}/{location}"
        df.write.parquet(folder)
        column_types = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
        metadata = self.spark.read.parquet(folder).agg(
            F.lit(site).alias("site"),
            F.lit(name).alias("table_name"),
            F.lit(location).alias("location"),
            *(
                F.lit(value).cast("bigint").alias(stat)
                for stat, value in get_folder_stats(folder).items()
            ),
            F.count("*").alias("row_count"),
            F.lit(df.columns).alias("column_names"),
            F.lit(column_types).alias("column_types"),
            F.array(*(F.count(quoted(column)) for column in df.columns)).alias(
                "value_counts"
            ),
        )
        self.publish_tables(metadata, key=["site", "table_name"])

    def publish_tables(self, tables: DataFrame, key: Sequence[str]) -> None:
        """Publish already written ``tables`` by upserting their manifest entries on ``key``."""
        entry_columns = [name for name in ENTRY_COLUMNS if name in tables.columns]
        new_entries = tables.select(*entry_columns, build_stored_entry(tables.columns))
        retained_entries = self.entries().join(new_entries, list(key), "left_anti")
        self.manifest.replace(
            retained_entries.unionByName(new_entries, allowMissingColumns=True)
        )

    def publish_files(self, tables: DataFrame) -> None:
        """Publish already written ``tables``, upserting on ``site`` and ``file_name``.

        Tracked files keep their table names. If a new file's table name would be empty or collide
        with another table's, a hash of the file name is appended.
        """
        key = ["site", "file_name"]
        existing_names = self.entries().selectExpr(*key, "table_name AS held_name")
        candidate_name = F.coalesce("held_name", table_name(F.col("file_name")))
        is_available = (
            F.count("*").over(Window.partitionBy("site", candidate_name)) == 1
        ) & (candidate_name != "")
        suffixed_name = F.format_string("%s_%.8s", candidate_name, F.md5("file_name"))
        resolved_name = F.coalesce(
            "held_name", F.when(is_available, candidate_name), suffixed_name
        ).alias("table_name")
        name_mapping = existing_names.join(tables.select(key), key, "full").select(
            *key, resolved_name
        )
        self.publish_tables(tables.drop("table_name").join(name_mapping, key), key)


def _verify_manifest_entry(entry: dict, root: str, recount: bool) -> Iterator[dict]:
    stored = entry["stored"]
    if stored is None:
        yield {}
        return
    folder = f"{root}/{stored['location']}"
    if any(
        stored[stat] not in (actual, None)
        for stat, actual in get_folder_stats(folder).items()
    ):
        yield {"saved_rows": stored["row_count"]}
        return
    if recount or stored["row_count"] is None:
        stored["row_count"] = count_stored_rows(storage.list_parts(folder))
    yield {"stored": stored, "saved_rows": stored["row_count"]}
