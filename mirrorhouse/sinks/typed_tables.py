"""Write many typed Parquet tables, each with its own schema, in one Spark job.

Spark's writer supports one schema per job, which would require a job for every table of every site.
Instead, Spark splits the records into size-bounded parts and sorts them, and Arrow streams each
part to storage one row group at a time. A part's file name and rows depend only on its task's
input, so task retries are idempotent.

Casting can lose a value's formatting: ``101.10`` is stored as 101.1. A sidecar file next to the
part, ignored by Spark's reader, preserves the original text for reading such columns as strings.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorhouse import storage
from mirrorhouse.functions.columns import explode_range
from mirrorhouse.functions.types import to_spark_type
from mirrorhouse.session import get_parallelism
from mirrorhouse.tasks import expand_rows
from mirrorhouse.workspace import ship_package, stage

PART_TEXT_SIZE = 64 << 20
# Casting and encoding fields takes several times their size, so this drives worker memory usage.
ROW_GROUP_BYTES = 4 << 20

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "string": pa.string(),
}
_TYPE_NAMES = {arrow_type: name for name, arrow_type in _ARROW_TYPES.items()}
_PART_KEY = ("file_id", "part_no")
_PART_METRIC_COLUMNS = ("part_count", "byte_count", "row_count")
_WRITE_RESULT_SCHEMA = (
    "part_count bigint, byte_count bigint, row_count bigint,"
    " column_names array<string>, column_types array<string>"
)
_PART, _SPELLINGS = "part-", "_spellings-"


def write_blocks(
    tables: DataFrame,
    blocks: DataFrame,
    fields: Column,
    root: str,
    part_size: int = PART_TEXT_SIZE,
) -> DataFrame:
    """Write each table's blocks to ``{root}/{location}`` when the result is evaluated.

    ``tables`` has ``file_id``, a new ``location``, ``text_size``, ``header`` and ``column_types``.
    ``blocks`` has ``file_id``, ``block_no`` and ``text_offset``, and ``fields`` extracts the fields
    of a block's records. Blocks are written by the task that reads them; whole blocks are shuffled
    only if there are too many table schemas to broadcast. Returns ``tables`` with ``part_count``,
    ``byte_count``, ``row_count``, ``column_names`` and ``column_types`` read back from the files.
    """
    specs = stage(_build_part_specs(tables, part_size))
    part_blocks = blocks.withColumn("part_no", F.expr(f"text_offset div {part_size}"))
    sorted_df = part_blocks.join(specs, ["file_id", "part_no"]).sortWithinPartitions(
        "file_id", "block_no"
    )
    result_schema = specs.schema["table"].dataType
    arrow_schema = to_arrow_schema(result_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, group in groupby(rows, key=lambda row: (row["file_id"], row["part_no"])):
            first = next(group)
            table = first["table"].as_py()
            records = (row["records"].values for row in chain([first], group))
            metrics = _write_part(root, table, first["block_no"].as_py(), records)
            yield pa.RecordBatch.from_pylist([table | metrics], arrow_schema)

    records_df = sorted_df.select(
        "file_id", "part_no", "block_no", "table", fields.alias("records")
    )
    return _aggregate_part_metrics(
        records_df.mapInArrow(write_partition, result_schema)
    )


def write_tables(
    tables: DataFrame, records: DataFrame, root: str, part_size: int = PART_TEXT_SIZE
) -> DataFrame:
    """Write tables like ``write_blocks``, but shuffle individual records into parts first.

    ``records`` has ``file_id``, ``text_offset``, ``record_no`` and ``fields``.
    """
    tables = stage(tables)
    # The spec is null on record rows, and Spark transfers null strings far faster than null arrays.
    spec = F.to_json(F.struct("table.location", "table.header", "table.column_types"))
    specs = _build_part_specs(tables, part_size).select(*_PART_KEY, spec.alias("spec"))
    rows = records.selectExpr(
        "file_id",
        f"text_offset div {part_size} AS part_no",
        "text_offset",
        "record_no",
        "fields",
    )
    partitioned_df = specs.unionByName(rows, allowMissingColumns=True).repartition(
        *_PART_KEY
    )
    # A part's spec row has a null offset, so it sorts before the part's records.
    sorted_df = partitioned_df.sortWithinPartitions(
        *_PART_KEY, "text_offset", "record_no"
    )
    result_schema = StructType(
        [tables.schema["file_id"], *StructType.fromDDL(_WRITE_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch_by_part(batch))
        for (file_id, part_no), group in groupby(chunks, key=_get_part_key):
            first = next(group)
            fields = (chunk["fields"] for chunk in chain([first.slice(1)], group))
            metrics = _write_part(
                root, json.loads(first["spec"][0].as_py()), part_no, fields
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_id": file_id} | metrics], arrow_schema
            )

    parts = sorted_df.select(*_PART_KEY, "spec", "fields").mapInArrow(
        write_partition, result_schema
    )
    return tables.drop("column_types").join(_aggregate_part_metrics(parts), "file_id")


def _split_batch_by_part(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    key_changes = (
        pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _PART_KEY
    )
    offsets = [
        index + 1 for index in pc.indices_nonzero(pc.or_(*key_changes)).to_pylist()
    ]
    return [
        batch[start:end]
        for start, end in pairwise([0, *offsets, len(batch)])
        if start < end
    ]


def _get_part_key(piece: pa.RecordBatch) -> tuple:
    return tuple(piece[name][0].as_py() for name in _PART_KEY)


def _build_part_specs(tables: DataFrame, part_size: int) -> DataFrame:
    """Build a ``table`` struct per ``file_id`` and ``part_no``, with null write result fields."""
    ship_package(tables.sparkSession)
    null_metrics = {name: F.lit(None).cast("bigint") for name in _PART_METRIC_COLUMNS}
    parts = tables.withColumns(
        null_metrics | {"column_names": F.lit(None).cast("array<string>")}
    )
    part_no = explode_range(F.expr(f"text_size div {part_size} + 1")).alias("part_no")
    return parts.select("file_id", part_no, F.struct(*parts.columns).alias("table"))


def _aggregate_part_metrics(parts: DataFrame) -> DataFrame:
    by_table = parts.groupBy(parts.drop(*_PART_METRIC_COLUMNS).columns)
    return by_table.agg(*(F.sum(name).alias(name) for name in _PART_METRIC_COLUMNS))


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, appending ``_1``, ``_2``... to case-insensitive duplicates."""
    reserved = {name.lower() for name in header}
    used, names = set(), []
    for index, header_name in enumerate(header):
        base = name = header_name or f"column{index}"
        suffix = 0
        while name.lower() in used or (
            name != header_name and name.lower() in reserved
        ):
            suffix += 1
            name = f"{base}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


def _iter_row_groups(records: Iterable[pa.Array]) -> Iterator[pa.ChunkedArray]:
    """Rebatch records into non-empty row groups of about ``ROW_GROUP_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, records):
        step = max(1, len(batch) * ROW_GROUP_BYTES // batch.nbytes)
        for start in range(0, len(batch), step):
            chunk = batch[start : start + step]
            if buffer and buffered_bytes + chunk.nbytes > ROW_GROUP_BYTES:
                yield pa.chunked_array(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.chunked_array(buffer)


def _convert_rows(
    fields: pa.ChunkedArray, schema: pa.Schema
) -> tuple[pa.Table, pa.Table]:
    """Cast records to ``schema``, returning the typed rows and the original text of lossy casts."""
    columns, original_text = [], {}
    for index, field in enumerate(schema):
        raw_values = _empty_to_null(pc.list_element(fields, index))
        columns.append(_cast_values(raw_values, _TYPE_NAMES[field.type]))
        if field.type != pa.string():
            original_text[field.name] = _original_text_if_lossy(raw_values, columns[-1])
    return pa.table(columns, schema=schema), pa.table(original_text)


def _write_files(
    paths: Mapping[str, str], schema: pa.Schema, records: Iterable[pa.Array]
) -> list[str]:
    """Write a part file, plus a sidecar if any cast is lossy, and return the paths written."""
    with ExitStack() as stack:
        writers, row_group_sizes = {}, []

        def open_writer(prefix: str, columns: pa.Schema) -> None:
            target = stack.enter_context(storage.write_file(paths[prefix]))
            writers[prefix] = stack.enter_context(pq.ParquetWriter(target, columns))

        open_writer(_PART, schema)
        for fields in _iter_row_groups(records):
            rows, original_text = _convert_rows(fields, schema)
            writers[_PART].write_table(rows)
            is_lossy = any(
                column.null_count < len(column) for column in original_text.columns
            )
            if is_lossy and _SPELLINGS not in writers:
                open_writer(_SPELLINGS, original_text.schema)
                # Sidecar rows align with part rows by position, so backfill earlier rows with nulls.
                for size in row_group_sizes:
                    nulls = [
                        pa.nulls(size, dtype) for dtype in original_text.schema.types
                    ]
                    writers[_SPELLINGS].write_table(
                        pa.table(nulls, schema=original_text.schema)
                    )
            if _SPELLINGS in writers:
                writers[_SPELLINGS].write_table(original_text)
            row_group_sizes.append(len(rows))
    return [paths[prefix] for prefix in writers]


def _write_part(
    root: str, table: dict, file_no: int, records: Iterable[pa.Array]
) -> dict:
    header = table["header"]
    schema = pa.schema(
        pa.field(name, _ARROW_TYPES[type_name], metadata={"header": header_name})
        for name, header_name, type_name in zip(
            deduplicate_column_names(header), header, table["column_types"]
        )
    )
    folder = f"{root}/{table['location']}"
    paths = {
        prefix: f"{folder}/{prefix}{file_no:07d}.parquet"
        for prefix in (_PART, _SPELLINGS)
    }
    byte_count = 0
    for path in _write_files(paths, schema, records):
        with storage.open_file(path) as source:
            byte_count += source.size()

    with storage.open_file(paths[_PART]) as source:
        parquet_file = pq.ParquetFile(source)
        row_count = parquet_file.metadata.num_rows
        stored_schema = parquet_file.schema_arrow
    return {
        "part_count": 1,
        "byte_count": byte_count,
        "row_count": row_count,
        "column_names": [_get_header_name(field) for field in stored_schema],
        "column_types": [_TYPE_NAMES[field.type] for field in stored_schema],
    }


def _empty_to_null(values: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.if_else(pc.equal(values, ""), None, values)


def _original_text_if_lossy(
    raw: pa.ChunkedArray, typed: pa.ChunkedArray
) -> pa.ChunkedArray:
    return pc.if_else(pc.equal(typed.cast(pa.string()), raw), None, raw)


def _get_header_name(field: pa.Field) -> str:
    return field.metadata[b"header"].decode()


def _cast_values(values: pa.ChunkedArray, type_name: str) -> pa.ChunkedArray:
    """Cast strings to ``type_name``. The values must already be valid for that type."""
    if type_name == "timestamp":
        values = _normalize_timestamp_text(values).cast(pa.timestamp("us", "UTC"))
    return values.cast(_ARROW_TYPES[type_name])


def _normalize_timestamp_text(timestamps: pa.ChunkedArray) -> pa.ChunkedArray:
    """Normalize timestamps to Arrow's format: a time, a zone and at most six fractional digits."""
    timestamps = pc.ascii_rtrim(timestamps.cast(pa.string()), "Z")
    length = pc.binary_length(timestamps)
    suffix = pc.utf8_slice_codeunits(timestamps, -6)
    has_sign = pc.or_(pc.starts_with(suffix, "+"), pc.starts_with(suffix, "-"))
    has_offset = pc.and_(has_sign, pc.greater(length, len("yyyy-MM-dd HH:mm:ss")))
    local_datetime = pc.if_else(
        has_offset, pc.utf8_slice_codeunits(timestamps, 0, -6), timestamps
    )
    default_suffix = pc.if_else(pc.equal(length, len("yyyy-MM-dd")), "T00:00:00Z", "Z")
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(local_datetime, 0, len("yyyy-MM-dd HH:mm:ss.SSSSSS")),
        pc.if_else(has_offset, suffix, default_suffix),
        "",
    )


def get_folder_stats(folder: str) -> dict[str, int]:
    """Return a table's current ``part_count`` and ``byte_count`` from storage."""
    sizes = {entry.base_name: entry.size for entry in storage.list_files(folder)}
    return {
        "part_count": sum(name.startswith(_PART) for name in sizes),
        "byte_count": sum(
            n for name, n in sizes.items() if name.startswith((_PART, _SPELLINGS))
        ),
    }


def count_stored_rows(paths: Sequence[str]) -> int:
    """Count the rows in the given Parquet files using their footer metadata."""
    total = 0
    for path in paths:
        with storage.open_file(path) as source:
            total += pq.read_metadata(source).num_rows
    return total


def _list_stored_parts(tables: DataFrame, root: str) -> DataFrame:
    """List each table's part files on the executors, one row per ``path``, and repartition."""

    def list_part_paths(table: dict) -> list[dict]:
        return [
            {"path": path} for path in storage.list_parts(f"{root}/{table['location']}")
        ]

    parts = expand_rows(
        tables, list_part_paths, tables.columns, "path string", batch_rows=1024
    )
    return parts.repartition(get_parallelism(tables.sparkSession))


def read_tables(tables: DataFrame, root: str, columns: Mapping[str, str]) -> DataFrame:
    """Read stored tables into one DataFrame with ``site`` and ``columns`` cast to the given types.

    ``tables`` has ``site``, ``location`` and ``places``, the indices of those columns in each table.
    Tables may differ in their other columns and stored types. Columns read as strings keep their
    original source text.
    """
    fields = (
        f"{name} {to_spark_type(type_name)}" for name, type_name in columns.items()
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            rows = _read_part(part["path"], part["places"], columns)
            yield from rows.add_column(
                0, "site", pa.repeat(part["site"], len(rows))
            ).to_batches()

    return _list_stored_parts(tables, root).mapInArrow(
        read_partition, ", ".join(["site string", *fields])
    )


def _read_part(
    path: str, column_indices: Sequence[int], columns: Mapping[str, str]
) -> pa.Table:
    with storage.open_file(path) as source:
        parquet_file = pq.ParquetFile(source)
        names = [parquet_file.schema_arrow.names[index] for index in column_indices]
        table = parquet_file.read(names, use_threads=False)
    sidecar = pa.table({})
    columns_to_restore = [
        name
        for name, type_name in zip(names, columns.values())
        if type_name == "string" and table[name].type != pa.string()
    ]
    sidecar_path = f"/{_SPELLINGS}".join(path.rsplit(f"/{_PART}", 1))
    if columns_to_restore and storage.exists(sidecar_path):
        with storage.open_file(sidecar_path) as source:
            sidecar = pq.ParquetFile(source).read(columns_to_restore, use_threads=False)

    def cast_column(name: str, type_name: str) -> pa.ChunkedArray:
        values = table[name].cast(_ARROW_TYPES[type_name], safe=False)
        return (
            pc.coalesce(sidecar[name], values)
            if name in sidecar.column_names
            else values
        )

    return pa.table(list(map(cast_column, names, columns.values())), list(columns))


def describe_columns(tables: DataFrame, root: str, distinct: bool = False) -> DataFrame:
    """Profile the stored tables in a ``write_tables`` result, one row per ``location`` and column.

    Returns ``column_no``, ``column_name``, ``column_type``, ``row_count``, ``null_count`` and, if
    ``distinct`` is set, the exact ``distinct_count`` of the typed values.
    """
    stats_df = expand_rows(
        _list_stored_parts(tables.select("location"), root),
        partial(_read_column_stats, distinct=distinct),
        keep=["location"],
        schema="column_no bigint, column_name string, column_type string, row_count bigint,"
        " null_count bigint, distinct_values array<string>",
    )
    group_keys = ["location", "column_no", "column_name", "column_type"]
    totals = [F.sum(name).alias(name) for name in ("row_count", "null_count")]
    if not distinct:
        return stats_df.groupBy(group_keys).agg(*totals)
    by_value = stats_df.withColumn("value", F.explode_outer("distinct_values"))
    by_value = by_value.groupBy(*group_keys, "value").agg(*totals)
    return by_value.groupBy(group_keys).agg(
        *totals, F.count("value").alias("distinct_count")
    )


def _read_column_stats(part: dict, distinct: bool) -> Iterator[dict]:
    """Yield column statistics for each row group in a part file, for Spark to aggregate."""
    with storage.open_file(part["path"]) as source:
        parquet_file = pq.ParquetFile(source)
        columns = [
            {
                "column_no": column_no,
                "column_name": _get_header_name(field),
                "column_type": _TYPE_NAMES[field.type],
            }
            for column_no, field in enumerate(parquet_file.schema_arrow, start=1)
        ]
        if not parquet_file.num_row_groups:
            yield from (
                column | {"row_count": 0, "null_count": 0} for column in columns
            )
        for index in range(parquet_file.num_row_groups):
            rows = parquet_file.read_row_group(index, use_threads=False)
            for column, values in zip(columns, rows.columns):
                yield column | {
                    "row_count": len(values),
                    "null_count": values.null_count,
                }
                if distinct:
                    strings = _distinct_values_as_strings(values)
                    yield column | {
                        "distinct_values": strings.to_numpy(zero_copy_only=False)
                    }


def _distinct_values_as_strings(values: pa.ChunkedArray) -> pa.Array:
    # Adding zero normalizes -0.0 to 0.0, so the two count as one value.
    normalized = pc.add(values, 0.0) if values.type == pa.float64() else values
    return pc.unique(normalized).drop_null().cast(pa.string())
