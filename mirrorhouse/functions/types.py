"""Infer column types from string values.

Each value's compatible types form a bitmask, so one ``bit_and`` aggregate gives those of a column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorhouse.functions.times import is_datetime_string

# A column is inferred as the first type compatible with all its values, falling back to 'string'.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}

_INTEGER = r"-?(?:0|[1-9]\d*+)"


def compatible_type_bits(value: Column) -> Column:
    """Return the bitmask of ``TYPE_BITS`` compatible with a non-empty, untrimmed value.

    Codes such as ``'007'`` and integers over 64 bits match no numeric type, as casting is lossy.
    """
    size = F.octet_length(value)
    in_range = (size < 19) | (
        (size <= 20) & value.cast("decimal(20)").between(-(2**63), 2**63 - 1)
    )
    integer_bits = F.when(in_range, TYPE_BITS["bigint"] | TYPE_BITS["double"])
    datetime_bits = (
        F.when(size == 10, TYPE_BITS["date"]).otherwise(0) + TYPE_BITS["timestamp"]
    )
    numeric_or_datetime_bits = (
        F.when((size >= 10) & is_datetime_string(value), datetime_bits)
        .when(value.rlike(rf"^{_INTEGER}\z"), integer_bits)
        .when(
            value.rlike(rf"^{_INTEGER}(?:\.\d++)?(?:[eE][+-]?\d++)?\z"),
            TYPE_BITS["double"],
        )
    )
    bits = F.when(value.between("-", ":"), numeric_or_datetime_bits).when(
        (size <= 5) & value.rlike(r"(?i)^(?:true|false)\z"), TYPE_BITS["boolean"]
    )
    return F.coalesce(bits, F.lit(0))


def preferred_type_name(bits: Column) -> Column:
    """Return the preferred type in a bitmask, or ``'string'`` if the mask is zero or null."""
    candidates = [
        F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def to_spark_type(type_name: str) -> str:
    """Return the Spark type used to store values of an inferred type."""
    return "timestamp_ntz" if type_name == "timestamp" else type_name
