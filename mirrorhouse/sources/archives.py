"""Read export folders as DataFrames of archives.

An *archives* DataFrame has one row per ZIP file, identified by ``site``, ``folder`` and
``file_name``, with ``modified_at`` and either the bytes in ``content`` or a ``path`` in shared
storage and its ``file_size``. Files given by path are streamed and may be of any size.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.columns import explode_mappings
from mirrorhouse.functions.names import from_folder_name, is_archive
from mirrorhouse.session import configure_session, get_parallelism
from mirrorhouse.sources import zipped
from mirrorhouse.tasks import expand_rows
from mirrorhouse.workspace import checkpoint

ARCHIVE_KEY = ["site", "folder", "file_name"]
PAIR_KEY = ["site", "file_name"]
DEFAULT_SITE = "default"

FileVisitor = Callable[[BinaryIO, dict], Iterable[dict]]


def list_archives(
    spark: SparkSession, paths: str | Mapping[str, str], folder: str = "export"
) -> DataFrame:
    """List the archives in a single folder, or in one folder per site, without recursing.

    Empty files and names that start with ``_`` are included. Spark's built-in file sources skip
    them, so a failed download would look like a deleted dataset. A missing folder raises an error
    for the same reason.
    """
    site_paths = paths if isinstance(paths, Mapping) else {DEFAULT_SITE: paths}
    folders = configure_session(spark).createDataFrame(
        [
            (site, folder, storage.qualify_path(spark, path))
            for site, path in site_paths.items()
        ],
        "site string, folder string, folder_path string",
    )
    return _list_archives_in_folders(folders)


def list_site_archives(
    spark: SparkSession, root: str, folder: str = "export"
) -> DataFrame:
    """List every site's archives using the ``{root}/{site}`` landing layout."""
    sites = list_subfolders(configure_session(spark), root).filter("name NOT LIKE '.%'")
    columns = from_folder_name(F.col("name")), F.lit(folder), "path"
    return _list_archives_in_folders(
        sites.select(*columns).toDF("site", "folder", "folder_path")
    )


def list_subfolders(spark: SparkSession, root: str) -> DataFrame:
    """List the ``name`` and ``path`` of each direct subfolder, repartitioned across tasks."""
    root = storage.qualify_path(spark, root)

    def list_children(_: dict) -> list[dict]:
        return [
            {"name": name, "path": f"{root}/{name}"}
            for name in storage.list_folders(root)
        ]

    folders = expand_rows(
        spark.range(0, 1, 1, 1), list_children, [], "name string, path string", 1024
    )
    return folders.repartition(get_parallelism(spark))


def _list_archives_in_folders(folders: DataFrame) -> DataFrame:
    files = expand_rows(
        folders,
        _list_folder_files,
        keep=["site", "folder"],
        schema="file_name string, modified_at timestamp_ntz, path string, file_size bigint",
    )
    return checkpoint(files.filter(is_archive(F.col("file_name"))))


def _list_folder_files(row: dict) -> Iterator[dict]:
    for entry in storage.list_files(row["folder_path"], missing_ok=False):
        yield {
            "file_name": entry.base_name,
            "modified_at": entry.mtime.astimezone(UTC).replace(tzinfo=None),
            "path": f"{row['folder_path']}/{entry.base_name}",
            "file_size": entry.size,
        }


def pair_folders(
    files: DataFrame, left: str, right: str, how: str = "inner"
) -> DataFrame:
    """Match the rows of two folders by site and file name, with inner, left or full join semantics.

    The other columns of each side become the structs ``left`` and ``right``. Unlike a self-join,
    this evaluates ``files`` only once.
    """
    side_struct = F.struct(*(name for name in files.columns if name not in ARCHIVE_KEY))
    side_aggs = [
        F.any_value(F.when(F.col("folder") == folder, side_struct), True).alias(name)
        for name, folder in (("left", left), ("right", right))
    ]
    required_sides = {"inner": ["left", "right"], "left": ["left"], "full": []}[how]
    pairs = (
        files.filter(F.col("folder").isin(left, right))
        .groupBy(PAIR_KEY)
        .agg(*side_aggs)
    )
    return pairs.dropna(subset=required_sides)


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot ``pair_folders`` output to one row per side, adding ``is_left`` and ``side``."""
    sides = [
        {"is_left": F.lit(name == "left"), "side": F.col(name)}
        for name in ("left", "right")
    ]
    return pairs.select("*", explode_mappings(*sides))


def visit_files(
    files: DataFrame,
    visitor: FileVisitor,
    schema: str,
    keep_cols: Sequence[str] = ARCHIVE_KEY,
) -> DataFrame:
    """Open each file on an executor and return the rows that ``visitor(stream, row)`` yields.

    ``row`` holds the file's ``keep_cols``, which are also prepended to each result row. They may
    include ``file_id``, a unique ID that this function assigns to each file.
    """
    source_col = "content" if "content" in files.columns else "path"
    files_with_id = _distribute_by_size(files).withColumn(
        "file_id", F.monotonically_increasing_id()
    )

    def open_and_visit(row: dict) -> Iterator[dict]:
        stream = (
            io.BytesIO(row["content"])
            if "content" in row
            else zipped.StoredFile(row["path"])
        )
        try:
            with stream:
                yield from visitor(stream, row)
        except zipped.RecordTooLongError as error:
            name = "/".join(row[column] for column in ARCHIVE_KEY)
            raise zipped.RecordTooLongError(f"{name}: {error}") from None

    return expand_rows(
        files_with_id.select(*keep_cols, source_col), open_and_visit, keep_cols, schema
    )


def _distribute_by_size(files: DataFrame) -> DataFrame:
    """Assign each partition's files to tasks round-robin, largest first, to reduce skew."""
    size = (
        F.octet_length("content") if "content" in files.columns else F.col("file_size")
    )
    num_tasks = get_parallelism(files.sparkSession)
    index = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
    sorted_df = files.sortWithinPartitions(size.desc(), *ARCHIVE_KEY)
    return sorted_df.withColumn(
        "task", (index % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")


def fingerprint_files(
    files: DataFrame, keep_cols: Sequence[str] = ARCHIVE_KEY
) -> DataFrame:
    """Compute the ``size_bytes`` and ``md5`` of each file."""
    if "content" in files.columns:
        size = F.octet_length("content").cast("bigint")
        return files.select(
            *keep_cols, size.alias("size_bytes"), F.md5("content").alias("md5")
        )
    return visit_files(
        files, _fingerprint_file, "size_bytes bigint, md5 string", keep_cols
    )


def _fingerprint_file(stream: BinaryIO, row: dict) -> list[dict]:
    return [zipped.compute_fingerprint(zipped.iter_file_chunks(stream))]
