"""CSV exports that round-trip losslessly.

An export is a directory of ordered part files, each with a header, so executors write in parallel.
``single_file=True`` writes a single file instead, for results that fit in a spreadsheet.

Null is written as an empty field. In single-column output that would be a blank line, which readers
skip, so it is written as ``""``. If that column is a string, ``""`` already encodes the empty string,
so null is written as ``\\N`` and values resembling this marker are escaped with an extra backslash.
"""

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mirrorhouse import storage
from mirrorhouse.functions.fields import join_fields
from mirrorhouse.functions.times import run_stamp
from mirrorhouse.tasks import expand_rows
from mirrorhouse.workspace import new_scratch_path, scratch_space, ship_package

ROWS_PER_PART = 500_000

_SINGLE_COLUMN_NULL_MARKER = r"\N"
_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class CsvExport:
    """A completed CSV export."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def name(self) -> str:
        """The base name of the export path."""
        return posixpath.basename(self.path)

    def read(self) -> DataFrame:
        """Read the export back with its original schema."""
        return read_csv(self.spark, self.path, self.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export by column position to allow duplicate names; quoted empty fields are ``''``."""
    dtypes = [field.dataType for field in schema]
    positional_schema = StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(dtypes)]
    )
    # Spark reads values equal to nullValue as null, so strings need a sentinel that never matches.
    null_value = uuid.uuid4().hex if StringType() in dtypes else ""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_value, mode="FAILFAST"
    )
    df = reader.csv(path, positional_schema)
    if dtypes == [StringType()]:
        unescaped = F.regexp_replace(df[0], r"^\\(\\+N)\z", "$1")
        df = df.select(F.when(df[0] != _SINGLE_COLUMN_NULL_MARKER, unescaped))
    return df.toDF(*schema.names)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> CsvExport:
    """Write ``df`` to ``path``, preserving row order. The path must not already exist."""
    spark = df.sparkSession
    path = storage.qualify_path(spark, path)
    if single_file:
        _write_single_file(df, path)
    else:
        _create_writer(df).option("maxRecordsPerFile", ROWS_PER_PART).csv(path)
    return CsvExport(spark, path, df.schema)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    if len(df.columns) > 1:
        return df.write.options(**_CSV_OPTIONS)
    if df.schema[0].dataType == StringType():
        encoded = F.coalesce(
            F.regexp_replace("value", r"^\\+N\z", r"\\$0"),
            F.lit(_SINGLE_COLUMN_NULL_MARKER),
        )
        df = df.toDF("value").select(encoded).toDF(*df.columns)
    return df.write.options(**_CSV_OPTIONS, nullValue='""')


def _write_single_file(df: DataFrame, path: str) -> None:
    """Write part files in parallel, then concatenate them into one file in a single task."""
    if storage.exists(path):
        raise FileExistsError(path)
    spark = df.sparkSession

    def concatenate_parts(part_dirs: dict) -> list[dict]:
        with storage.write_file(path) as target:
            for part in chain.from_iterable(
                map(storage.list_parts, part_dirs.values())
            ):
                with storage.open_file(part) as source:
                    shutil.copyfileobj(source, target)
        return [{"path": path}]

    with scratch_space():
        header_dir = new_scratch_path(spark)
        body_dir = new_scratch_path(spark)
        df.limit(0).write.options(**_CSV_OPTIONS).csv(header_dir)
        _create_writer(df).csv(body_dir, header=False)
        task_df = spark.range(1).select(
            F.lit(header_dir).alias("header"), F.lit(body_dir).alias("body")
        )
        expand_rows(task_df, concatenate_parts, keep=[], schema="path string").count()


def export_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    timestamp: str | None = None,
    single_file: bool = False,
) -> CsvExport:
    """Write ``df`` to ``{output_dir}/{name}_{timestamp}.csv``, creating the directory if needed."""
    return write_csv(
        df, f"{output_dir}/{name}_{timestamp or run_stamp()}.csv", single_file
    )


def write_many_csvs(df: DataFrame) -> int:
    """Write multiple exports with different headers in one job and return the file count.

    ``df`` holds the export's ``folder``, ``name`` and ``header``, and each row's ``position`` (any
    sortable value) and ``fields``. The header and fields are string arrays; a row with null fields
    only ensures that its file is created. With a ``part_no`` column each export is a directory of
    part files; otherwise it is a single file. Without ``position`` there is no shuffle, so each
    file's rows must already be contiguous and sorted within one partition.
    """
    ship_package(df.sparkSession)
    part_no = F.col("part_no") if "part_no" in df.columns else F.lit("")
    keyed_df = df.withColumn("part", F.concat_ws("/", "folder", "name", part_no))
    if "position" in df.columns:
        keyed_df = keyed_df.repartition("part").sortWithinPartitions("part", "position")
    line = F.coalesce(F.concat(join_fields(F.col("fields")), F.lit("\n")), F.lit(""))
    lines = keyed_df.select(
        "part", join_fields(F.col("header")).alias("header"), line.alias("line")
    )
    return lines.mapInArrow(_write_parts, "path string").count()


def _write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = []
    for part_key, part_batches in groupby(
        _split_batches_by_part(batches), key=lambda batch: batch["part"][0].as_py()
    ):
        output_dir, name, part_no = part_key.rsplit("/", 2)
        path = f"{output_dir}/{storage.storable_name(name)}"
        paths.append(f"{path}/part-{int(part_no):07d}.csv" if part_no else path)
        first_batch = next(part_batches)
        with storage.write_file(paths[-1]) as target:
            target.write(f"{first_batch['header'][0]}\n".encode())
            for batch in chain([first_batch], part_batches):
                target.write(
                    "".join(batch["line"].to_numpy(zero_copy_only=False)).encode()
                )
    yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches wherever the ``part`` value changes."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["part"]).run_ends.to_numpy()
        for start, end in zip(np.r_[0, run_ends], run_ends):
            yield batch[start:end]
