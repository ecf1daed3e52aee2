"""Tests that shuffle blocks reach their target partitions intact under any task assignment."""

import numpy as np
import pyarrow as pa
import pytest

from mirrorhouse.llm import blocks
from mirrorhouse.session import get_parallelism

NUMBER_DTYPE = np.dtype("i8")


def shuffle_by_modulo(spark, count: int, num_targets: int):
    """Build shuffle blocks from ten chunks of ``range(count)``, partitioned by modulo."""
    batches = [
        blocks.build_shuffle_blocks(chunk, chunk % num_targets)
        for chunk in np.split(np.arange(count), 10)
    ]
    return spark.createDataFrame(
        pa.Table.from_batches(batches), blocks.SHUFFLE_BLOCK_SCHEMA
    )


@pytest.mark.parametrize("targets_per_task", [1, 5])
def test_each_target_partition_is_mapped_in_one_call(
    spark, monkeypatch, targets_per_task
):
    monkeypatch.setattr(blocks, "_MAX_RECEIVERS", 1)
    num_targets = targets_per_task * get_parallelism(spark)
    result_df = blocks.shuffle_and_map(
        shuffle_by_modulo(spark, 20 * num_targets, num_targets),
        num_targets,
        NUMBER_DTYPE,
        lambda numbers: pa.record_batch({"numbers": [np.sort(numbers)]}),
        "numbers array<bigint>",
    )
    rows = result_df.selectExpr("numbers", "spark_partition_id() AS task").collect()
    expected = [
        list(range(target, 20 * num_targets, num_targets))
        for target in range(num_targets)
    ]
    assert sorted(row.numbers for row in rows) == expected
    assert len({row.task for row in rows}) == get_parallelism(spark)


def test_skewed_partition_is_mapped_in_bounded_chunks(spark):
    result_df = blocks.shuffle_and_map_chunks(
        shuffle_by_modulo(spark, 1000, 1),
        1,
        NUMBER_DTYPE,
        lambda chunks: [pa.record_batch({"sizes": [list(map(len, chunks))]})],
        "sizes array<bigint>",
        portion=250,
    )
    assert [row.sizes for row in result_df.collect()] == [[300, 300, 300, 100]]
