"""Small helpers for building expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an identifier. CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0), count - 1))


def explode_mappings(*mappings: Mapping[str, Column]) -> Column:
    """Generate one row per mapping of column names to values. Unlike a union, this scans once."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items()))
        for row in mappings
    )
    return F.inline(F.array(*structs))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside array lambdas, Spark re-evaluates an expression each time it is referenced.
    """
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters don't recompute it."""
    return F.explode(F.array(value))
