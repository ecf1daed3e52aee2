"""Run Python on executors: row by row for file I/O, in bounded chunks for array operations."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorhouse.workspace import ship_package


def expand_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    keep: Sequence[str],
    schema: str,
    batch_rows: int = 16,
) -> DataFrame:
    """Flat-map ``func`` over rows, prepending the ``keep`` columns to each dict it yields.

    ``schema`` describes those dicts; missing keys become null. Results are emitted in small
    batches because a single output row may contain a megabyte of records.
    """
    ship_package(df.sparkSession)
    output_schema = StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for index in range(batch.num_rows):
                [row] = batch.slice(index, 1).to_pylist()
                passthrough = {name: row[name] for name in keep}
                for new_fields in func(row):
                    buffer.append(passthrough | new_fields)
                    if len(buffer) == batch_rows:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of about ``chunk_rows`` rows to bound memory."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, _iter_chunks(batches, chunk_rows)), schema
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            buffer.append(batch.slice(start, chunk_rows))
            row_count += len(buffer[-1])
            if row_count >= chunk_rows:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
