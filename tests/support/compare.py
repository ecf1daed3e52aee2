"""Helpers for reading test tables without Spark and comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from mirrorhouse.sources.tables import SCHEMAS


@cache
def table_rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return value


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected: {extra[:3]!r:.900}\n"
            f"{len(missing)} missing: {missing[:3]!r:.900}"
        )


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
