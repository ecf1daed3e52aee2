"""Normalize two all-string tables and compute a row-level diff without a join key."""

from collections.abc import Collection, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import quoted
from mirrorhouse.functions.markup import html_to_text, looks_like_html
from mirrorhouse.functions.text import fold_text, normalize_text

LEFT_LABEL, RIGHT_LABEL = "from_EDW", "from_DHUB"
HTML_SAMPLE_ROWS = 10


def cutoff_value(df: DataFrame, order_by: str, num_rows: int) -> Column:
    """Return the last of the first ``num_rows`` sorted values of a unique column, or null if empty."""
    rows = df.select(order_by).orderBy(order_by).take(num_rows)
    return F.lit(rows[-1][0] if rows else None)


def first_rows(df: DataFrame, order_by: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the lowest values in the unique column ``order_by``.

    The cutoff is computed from that column alone, so the full-row scan skips most of the table.
    """
    return df.filter(F.col(order_by) <= cutoff_value(df, order_by, num_rows))


def detect_html_columns(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    sample_rows: int = HTML_SAMPLE_ROWS,
) -> list[str]:
    """Return the ``columns`` with an HTML-like value in the first ``sample_rows`` rows.

    Blank values count toward the sample size.
    """
    html_flags = F.transform(F.array(*map(quoted, columns)), looks_like_html)
    sample = first_rows(df, order_by, sample_rows).select(html_flags).collect()
    return [
        name
        for index, name in enumerate(columns)
        if any(row[0][index] for row in sample)
    ]


@lru_cache(maxsize=1024)
def normalized(path: str, html: bool = False) -> Column:
    """Normalize the column or struct field at ``path`` for comparison. The result is never null."""
    return normalize_text(F.col(path), html_to_text if html else fold_text)


def normalize_table(
    df: DataFrame, columns: Sequence[str], html_columns: Collection[str] = ()
) -> DataFrame:
    """Normalize case and whitespace in ``columns`` and replace missing values with empty strings.

    Markup is also stripped from those listed in ``html_columns``.
    """
    return df.withColumns(
        {name: normalized(quoted(name), name in html_columns) for name in columns}
    )


def union_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union both tables on ``columns`` (default: the left table's) and add an ``is_left`` flag.

    Extra columns on the right are dropped. Missing ones raise ``ValueError`` (case-sensitive).
    """
    columns = left.columns if columns is None else columns
    if missing := [name for name in columns if name not in right.columns]:
        raise ValueError(f"the right table lacks the columns {missing}")
    quoted_columns = [quoted(name) for name in columns]
    tagged_left = left.select(*quoted_columns, F.lit(True).alias("is_left"))
    return tagged_left.union(right.select(*quoted_columns, F.lit(False)))


def count_rows_by_side(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``left_count`` and ``right_count`` for each distinct row of ``union_sides`` output.

    Rows are grouped by value, not by hash, and duplicates are pre-aggregated before the shuffle.
    """
    return df.groupBy(*map(quoted, columns)).agg(
        F.count_if("is_left").alias("left_count"),
        F.count_if(~F.col("is_left")).alias("right_count"),
        *extra_aggs,
    )


def is_singleton() -> Column:
    """Return whether a ``count_rows_by_side`` row occurs exactly once across both sides."""
    return F.col("left_count") + F.col("right_count") == 1


def side_label() -> Column:
    """Return the source label of a ``count_rows_by_side`` row that occurs on only one side."""
    return F.when(F.col("left_count") > 0, LEFT_LABEL).otherwise(RIGHT_LABEL)


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str] | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return the rows that occur exactly once across both tables, labeled with their source.

    This is not a set difference: a row duplicated on one side is excluded.
    """
    columns = left.columns if columns is None else columns
    if source_column.lower() in {name.lower() for name in columns}:
        raise ValueError(
            f"{source_column!r} is a data column; choose another source_column"
        )
    singletons = count_rows_by_side(union_sides(left, right, columns), columns).filter(
        is_singleton()
    )
    return singletons.select(*map(quoted, columns), side_label().alias(source_column))
