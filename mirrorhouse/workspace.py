"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mirrorhouse import storage
from mirrorhouse.session import temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are never read again once their result has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package: "weakref.WeakSet[SparkContext]" = weakref.WeakSet()
_process_scratch_folders: list[str] = []
_scratch_folders: ContextVar[list[str]] = ContextVar(
    "scratch_folders", default=_process_scratch_folders
)


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or _is_child_path(current_dir, configured_dir)
    ):
        return current_dir
    root = configured_dir or _get_temp_root(sc)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def _is_child_path(path: str, parent: str) -> bool:
    return path.rpartition("/")[0].endswith(parent.rpartition(":")[2].strip("/"))


def _get_temp_root(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="mirrorhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared root."""
    root = storage.qualify_path(spark, parent) if parent else get_shared_root(spark)
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the current ``scratch_space`` or process exits."""
    folder = new_folder_path(spark, "stage")
    _scratch_folders.get().append(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitions."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on executor disks for a ``with`` block; lost partitions are recomputed.

    Unlike a checkpoint, this keeps the partitioning key visible to the optimizer.
    """
    # Without this setting, AQE would not coalesce the small partitions of a cached plan.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with temporary_settings(frame.sparkSession, aqe_conf):
        frame.persist(StorageLevel.DISK_ONLY)
        try:
            yield frame
        finally:
            frame.unpersist()


def stage(frame: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in shared storage.

    Unlike a checkpoint, the result has accurate size statistics, so Spark broadcasts it exactly
    when it is small, and later reads can prune columns and split large files.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark)
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        frame.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the tables staged within a block or decorated function when it exits.

    Use it around a job that writes its own output; DataFrames staged inside can't be read later.
    """
    scope_folders: list[str] = []
    token = _scratch_folders.set(scope_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        _remove_scratch_folders(scope_folders)


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and delete its intermediate staged tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope_folders = _scratch_folders.get()
        with scratch_space():
            result = stage(job(*args, **kwargs))
            outer_scope_folders.append(_scratch_folders.get().pop())
        return result

    return wrapper


def _remove_scratch_folders(scratch_folders: list[str]) -> None:
    for folder in filter(storage.exists, scratch_folders):
        storage.remove_folder(folder)


atexit.register(_remove_scratch_folders, _process_scratch_folders)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, resources.files(__package__), __package__)
    path = f"{new_folder_path(spark, __package__)}.zip"
    with storage.write_file(path) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
