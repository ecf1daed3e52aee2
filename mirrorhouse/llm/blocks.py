"""Run vectorized code on size-bounded blocks of rows and shuffle the small records it produces.

Spark's per-row overhead dominates for records of a few bytes. Per-word and per-window records are
therefore packed into *shuffle blocks*: one row holds all of an input block's records for one target.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    binary_array,
    run_start_mask,
    occurrence_numbers,
    counts_to_offsets,
)
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import ship_package

BLOCK_BYTES = 1 << 20
SHUFFLE_BLOCK_SCHEMA = "target int, records binary"

# Fixed overhead added to each row's size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
# Spark tracks every shuffle partition, so targets beyond this limit share tasks.
_MAX_RECEIVERS = 1 << 15

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_partitions(
    df: DataFrame, run: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``run`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def run_and_release(batches: Batches) -> Batches:
        yield from run(batches)
        # Workers are reused across tasks, so release unused memory for later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def map_blocks(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to blocks of about ``block_bytes`` of ``text``. Values are never split."""
    return map_partitions(
        df, lambda batches: map(transform, text_blocks(batches, block_bytes)), schema
    )


def text_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Split batches into blocks whose ``text`` exceeds ``block_bytes`` by less than one value."""
    for batch in batches:
        yield from _split_batch(batch, "text", np.arange(len(batch)), block_bytes)


def _split_batch(
    batch: pa.RecordBatch,
    payload_column: str,
    split_points: np.ndarray,
    block_bytes: int,
) -> Batches:
    byte_offsets = counts_to_offsets(
        pc.binary_length(batch[payload_column]).to_numpy() + _ROW_BYTES
    )
    starts = split_points[run_start_mask(byte_offsets[split_points] // block_bytes)]
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: BatchTransform,
    schema: str,
    order: Sequence[str | Column] = (),
    payload_column: str = "text",
    balanced: bool = False,
) -> DataFrame:
    """Like ``map_blocks``, but each block holds complete groups of ``keys``, sorted by ``order``.

    Unlike ``applyInArrow``, one call handles many small groups. The caller must bound the group
    size. Block size is measured on ``payload_column``. ``balanced`` uses range partitioning, which
    samples the rows first, to avoid skew from large groups hashing to the same partition.
    """

    def iter_blocks(batches: Batches) -> Batches:
        pending_group = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending_group, batch])
            starts = group_bounds(rows, keys)[:-1]
            yield from _split_batch(
                rows.slice(0, starts[-1]), payload_column, starts[:-1], BLOCK_BYTES
            )
            pending_group = [rows.slice(starts[-1])]
        yield from pending_group

    repartition = df.repartitionByRange if balanced else df.repartition
    sorted_df = repartition(
        get_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order)
    return map_partitions(
        sorted_df, lambda batches: map(transform, iter_blocks(batches)), schema
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the row count."""
    codes = [batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys]
    return np.append(np.flatnonzero(run_start_mask(*codes)), len(batch))


def distinct_rows(block: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Deduplicate a block on the integer columns ``keys``, keeping the first occurrence."""
    is_first = occurrence_numbers(*(block[key].to_numpy() for key in keys)) == 0
    return block if is_first.all() else block.filter(is_first)


def build_shuffle_blocks(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one ``SHUFFLE_BLOCK_SCHEMA`` row per distinct target."""
    order = np.argsort(targets, kind="stable")
    starts = np.flatnonzero(run_start_mask(targets[order]))
    offsets = np.append(starts, len(order)) * records.itemsize
    return pa.record_batch(
        {
            "target": targets[order[starts]].astype(np.int32),
            "records": binary_array(records.take(order).view(np.uint8), offsets),
        }
    )


def shuffle_and_map(
    blocks_df: DataFrame,
    num_targets: int,
    dtype: np.dtype,
    transform: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition shuffle blocks by target and call ``transform`` once on each target's records.

    ``num_targets`` must be large enough for each target's records to fit in memory.
    """
    return shuffle_and_map_chunks(
        blocks_df, num_targets, dtype, partial(map, transform), schema, math.inf
    )


def shuffle_and_map_chunks(
    blocks_df: DataFrame,
    num_targets: int,
    dtype: np.dtype,
    transform: Callable[[Iterator[np.ndarray]], Batches],
    schema: str,
    portion: float,
) -> DataFrame:
    """Like ``shuffle_and_map``, but stream each target in chunks of about ``portion`` records."""

    def iter_chunks(
        rows: Iterator[tuple[int, pa.BinaryScalar]],
    ) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for _, shuffle_block in rows:
            buffer += shuffle_block.as_buffer()
            if len(buffer) >= portion * dtype.itemsize:
                yield np.frombuffer(buffer, dtype)
                buffer = bytearray()
        if buffer:
            yield np.frombuffer(buffer, dtype)

    def process_partition(batches: Batches) -> Batches:
        rows = (zip(batch["target"].to_pylist(), batch["records"]) for batch in batches)
        for _, target_rows in groupby(chain.from_iterable(rows), itemgetter(0)):
            yield from transform(iter_chunks(target_rows))

    num_partitions = min(
        num_targets, max(get_parallelism(blocks_df.sparkSession), _MAX_RECEIVERS)
    )
    partitioned_df = blocks_df.repartitionById(
        num_partitions, F.col("target") % num_partitions
    )
    sorted_df = (
        partitioned_df.sortWithinPartitions("target")
        if num_partitions < num_targets
        else partitioned_df
    )
    return map_partitions(sorted_df, process_partition, schema)
