"""Fault injection for testing that jobs recover from task failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def first_attempts_lost(spark: SparkSession) -> Iterator[None]:
    """Patch ``mapInArrow`` so partition 0 fails its first attempt after processing all batches."""
    retry_counter = spark.sparkContext.accumulator(0)
    map_in_arrow = DataFrame.mapInArrow

    def map_and_fail(df, func, schema):
        def run_and_fail(batches):
            yield from func(batches)
            task = TaskContext.get()
            if task.partitionId() == task.attemptNumber() == 0:
                raise RuntimeError("made-up loss of a task")
            retry_counter.add(task.attemptNumber())

        return map_in_arrow(df, run_and_fail, schema)

    with patch.object(DataFrame, "mapInArrow", map_and_fail):
        yield
    assert retry_counter.value, "no task was run again"
