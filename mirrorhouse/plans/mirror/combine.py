"""Build tables by unioning a data set across sites or by loading very large CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import sum_where
from mirrorhouse.functions.fields import lowercase_header, select_fields, header_index
from mirrorhouse.operators.inference import infer_schemas
from mirrorhouse.operators.ordering import SortedRows
from mirrorhouse.plans.exports.inventory import with_table_names
from mirrorhouse.plans.mirror.store import Mirror, generate_location
from mirrorhouse.sinks.typed_tables import describe_columns, write_tables
from mirrorhouse.sources.archives import DEFAULT_SITE
from mirrorhouse.sources.lines import parse_lines
from mirrorhouse.sources.records import READABLE, unpack_archives
from mirrorhouse.workspace import stage, staged_result

ALL_SITES = "all-sites"
SITE_COLUMN = "export_site"


@staged_result
def combine_sites(
    mirror: Mirror, archives: DataFrame, site: str = ALL_SITES
) -> DataFrame:
    """Union each data set across sites by column name and store it as one table under ``site``.

    Names match case-insensitively, missing columns are filled with nulls, and types are inferred
    from all sites' values. ``SITE_COLUMN`` records each row's source site. Returns one row per
    table and data column.
    """
    unpacked = unpack_archives(archives)
    loadable = with_table_names(unpacked.files).filter(
        F.col("name_ok") & (F.col("status") == READABLE)
    )
    normalized = loadable.withColumn("names", lowercase_header(F.col("header")))
    sources = SortedRows(normalized, ["site"], ["table_name"])
    layouts = stage(_build_combined_layouts(sources.rows, site))
    records = unpacked.well_formed(
        stage(_map_sources_to_layouts(sources, layouts))
    ).select(
        "site",
        "record_no",
        select_fields(F.col("fields"), F.col("places")).alias("fields"),
        F.col("table_name").alias("file_id"),
        (F.col("text_start") + F.col("text_offset")).alias("text_offset"),
    )

    files = layouts.selectExpr("*", "table_name AS file_id", "columns.name AS header")
    tables = infer_schemas(files, records).withColumns(
        {
            "header": F.array_append("header", SITE_COLUMN),
            "column_types": F.array_append("column_types", "string"),
        }
    )
    records = records.withColumn("fields", F.array_append("fields", F.col("site")))
    written_tables = stage(write_tables(tables, records, mirror.root, mirror.part_size))
    mirror.publish_tables(written_tables, key=["site", "table_name"])

    column_stats = describe_columns(written_tables, mirror.root).join(
        layouts, "location"
    )
    return column_stats.filter(F.col("column_no") <= F.size("columns")).select(
        "table_name",
        "column_name",
        F.col("columns.site_count")[F.col("column_no") - 1].alias("site_count"),
        "column_type",
        "row_count",
        "null_count",
    )


def _build_combined_layouts(sources: DataFrame, site: str) -> DataFrame:
    """Return each table's ``columns`` (by earliest position), ``text_size`` and ``location``."""
    source_columns = sources.select(
        "*", F.posexplode(F.array_distinct("names")).alias("place", "name")
    )
    merged_columns = source_columns.groupBy("table_name", "name").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("site_count"),
        sum_where(F.col("place") == 0, "text_size").alias("text_size"),
    )
    column_struct = F.struct("first_place", "name", "site_count")
    layouts = merged_columns.groupBy("table_name").agg(
        F.sort_array(F.collect_list(column_struct)).alias("columns"),
        F.sum("text_size").alias("text_size"),
    )
    location = generate_location(F.lit(site), F.col("table_name"))
    return layouts.withColumns({"site": F.lit(site), "location": location})


def _map_sources_to_layouts(sources: SortedRows, layouts: DataFrame) -> DataFrame:
    """Return each archive's offset and column mapping for the combined table.

    ``text_start`` is the offset, and ``places`` holds each combined column's index in the source
    header. Offsets are cumulative, so small sites share a part file and large ones span several.
    """
    sources_with_offsets = sources.with_running_total("text_end", F.col("text_size"))
    return sources_with_offsets.join(
        layouts.select("table_name", "columns"), "table_name"
    ).select(
        "file_id",
        "block_count",
        "site",
        "table_name",
        (F.col("text_end") - F.col("text_size")).alias("text_start"),
        F.transform(
            "columns.name", lambda name: header_index(name, F.col("names"))
        ).alias("places"),
    )


@staged_result
def load_lines(mirror: Mirror, lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Store each file in ``lines`` as a typed table, dropping malformed records.

    Returns one row per file and column, with statistics read back from the stored table.
    """
    parsed = parse_lines(lines)
    files = parsed.files.withColumns(
        {
            "site": F.lit(site),
            "file_name": F.col("file_id"),
            "location": generate_location(F.lit(site), F.col("file_id")),
        }
    )
    records = parsed.records.filter("well_formed")
    tables = infer_schemas(files, records)
    written_tables = stage(write_tables(tables, records, mirror.root, mirror.part_size))
    mirror.publish_files(written_tables)

    return (
        describe_columns(written_tables, mirror.root, distinct=True)
        .join(
            written_tables.select("location", "file_name", "record_count"), "location"
        )
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            "column_type",
            "row_count",
            "null_count",
            "distinct_count",
            "record_count - row_count AS dropped_records",
        )
    )
