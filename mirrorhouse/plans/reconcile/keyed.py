"""Compare and repair two text exports using a key column.

Rows with a missing key are excluded, and duplicate keys resolve to the last row in the file.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings, quoted
from mirrorhouse.functions.text import canonical_number, is_missing
from mirrorhouse.functions.times import parse_time
from mirrorhouse.operators.diff import normalized, union_sides
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.plans.reconcile.tables import TextExports
from mirrorhouse.sinks.versions import KeyedTable
from mirrorhouse.workspace import stage


def has_key(key: str) -> Column:
    """Return whether a row's key is neither null nor a missing-value token."""
    return ~is_missing(F.col(quoted(key)))


def match_by_key(combined: DataFrame, key: str) -> DataFrame:
    """Group the unioned sides by key, keeping each side's last row as ``left`` and ``right``."""
    value_columns = [
        quoted(name)
        for name in combined.columns
        if name not in (key, "row_no", "is_left")
    ]
    row = F.struct("row_no", *value_columns)
    return combined.groupBy(quoted(key)).agg(
        F.max(F.when(F.col("is_left"), row)).alias("left"),
        F.max(F.when(~F.col("is_left"), row)).alias("right"),
    )


def diff_by_key(exports: TextExports, key: str) -> DataFrame:
    """Return normalized keys found on only one side, and the changed columns of shared keys."""
    value_columns = [name for name in exports.columns if name != key]
    matched = match_by_key(
        exports.normalized_rows().filter(F.col(quoted(key)) != ""), key
    )
    left, right = F.col("left"), F.col("right")
    changed_columns = F.array_compact(
        F.array(*(F.when(left[n] != right[n], n) for n in value_columns))
    )
    has_changed = F.size("changed") > 0
    change_kind = (
        F.when(left.isNull(), "dhub_only")
        .when(right.isNull(), "edw_only")
        .otherwise("changed")
    )
    return (
        matched.withColumn("changed", changed_columns)
        .filter(left.isNull() | right.isNull() | has_changed)
        .select(
            quoted(key),
            change_kind.alias("change_kind"),
            F.when(has_changed, F.col("changed")).alias("changed_columns"),
            left["row_no"].alias("edw_row_no"),
            right["row_no"].alias("dhub_row_no"),
        )
    )


def classify_mismatches(exports: TextExports, key: str) -> DataFrame:
    """Count key-matched row pairs by column and mismatch cause.

    ``cause`` is the first matching category out of identical, missing_token, case_or_space,
    markup (in the exports' ``html_columns``), number_format, time_format and different.
    """
    value_columns = [name for name in exports.columns if name != key]
    pairs = match_by_key(exports.raw_rows().filter(has_key(key)), key).dropna()
    left, right = F.col("left"), F.col("right")
    by_column = [
        {"column_name": F.lit(name), "a": left[name], "b": right[name]}
        for name in value_columns
    ]
    cells = pairs.select(explode_mappings(*by_column))
    a, b = F.col("a"), F.col("b")
    is_html = F.col("column_name").isin(*(exports.html_columns or ()))
    cause = (
        F.when(a.eqNullSafe(b), "identical")
        .when(is_missing(a) & is_missing(b), "missing_token")
        .when(normalized("a") == normalized("b"), "case_or_space")
        .when(
            is_html & (normalized("a", html=True) == normalized("b", html=True)),
            "markup",
        )
        .when(canonical_number(a) == canonical_number(b), "number_format")
        .when(parse_time(a) == parse_time(b), "time_format")
        .otherwise("different")
    )
    return cells.groupBy("column_name", cause.alias("cause")).agg(
        F.count("*").alias("pair_count")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the last row for each key in an export, dropping ``row_no``."""
    return latest_per_key(df.filter(has_key(key)), [key], ["row_no"]).drop("row_no")


def merge_export(
    table: KeyedTable, export: DataFrame, html_columns: Collection[str] = ()
) -> DataFrame:
    """Upsert an export into a stored text table, skipping rows that match after normalization.

    Only new and changed rows are written, so the merge is idempotent. Returns each key's
    ``action``: inserted, updated, unchanged, or retained if the key is absent from the export.
    """
    [key] = table.key
    existing = table.read()
    value_columns = [name for name in existing.columns if name != key]
    combined = union_sides(
        existing.withColumn("row_no", F.lit(0)), export.filter(has_key(key))
    )

    def is_unchanged(name: str) -> Column:
        left = f"left.{quoted(name)}"
        right = f"right.{quoted(name)}"
        is_html = name in html_columns
        normalized_equal = normalized(left, is_html) == normalized(right, is_html)
        return F.when(F.equal_null(left, right), True).otherwise(normalized_equal)

    action = (
        F.when(F.isnull("left"), "inserted")
        .when(F.isnull("right"), "retained")
        .when(
            F.array_min(F.array(F.lit(True), *map(is_unchanged, value_columns))),
            "unchanged",
        )
        .otherwise("updated")
    )
    classified = match_by_key(combined, key).withColumn("action", action)
    incoming = F.when(F.col("action").isin("inserted", "updated"), F.col("right"))
    actions = stage(
        classified.select(quoted(key), "action", incoming.alias("incoming"))
    )
    upserts = actions.filter("incoming IS NOT NULL").select(quoted(key), "incoming.*")
    table.apply(upserts.drop("row_no"))
    return actions.drop("incoming")


def repair_export(exports: TextExports, key: str, folder: str) -> DataFrame:
    """Store the left export as ``{folder}/table`` and merge the right one into it.

    Rows with a missing key are written to ``{folder}/quarantine``. Returns the merged table's rows
    with their ``action``.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in exports.columns)
    table = KeyedTable(exports.left.sparkSession, f"{folder}/table", schema, [key])
    exports.raw_rows().filter(~has_key(key)).write.parquet(f"{folder}/quarantine")
    table.apply(deduplicate_by_key(exports.left, key))
    actions = merge_export(table, exports.right, exports.html_columns or ())
    return (
        table.read().join(actions, key).select(*map(quoted, exports.columns), "action")
    )
