"""CLI, run as ``python -m mirrorhouse COMMAND`` or ``spark-submit __main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import chain, islice
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.catalog import describe_queries, get_builtin_queries
from mirrorhouse.functions.text import MISSING_TOKENS
from mirrorhouse.operators.diff import HTML_SAMPLE_ROWS
from mirrorhouse.plans.exports.inventory import count_records
from mirrorhouse.plans.exports.unpack import unpack_flat
from mirrorhouse.plans.extracts import listings
from mirrorhouse.plans.extracts.landing import LandingJob
from mirrorhouse.plans.mirror import refresh
from mirrorhouse.plans.mirror.cleanup import find_expired_folders
from mirrorhouse.plans.mirror.combine import load_lines
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.mirror.weekly import download_and_refresh
from mirrorhouse.plans.reconcile.folders import reconcile_folders
from mirrorhouse.plans.reports.named import (
    export_mirror_queries,
    build_standard_queries,
)
from mirrorhouse.plans.runs import OUTPUT_DIR_SETTING, Run
from mirrorhouse.session import create_session, temporary_settings
from mirrorhouse.sinks.csv import export_csv
from mirrorhouse.sources.archives import DEFAULT_SITE, list_archives
from mirrorhouse.sources.lines import read_lines
from mirrorhouse.workspace import scratch_space, stage

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int]

_LOAD_FAILED_CONDITION = "action IN ('bad_name', 'unreadable', 'no_csv')"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit status 1 if it completed but had to skip some input."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_space():
        return arguments.run(spark or create_session(), arguments)


def _show_result(
    result_df: DataFrame, arguments: Arguments, trouble: str = "false"
) -> int:
    """Print the sorted rows up to the ``--show`` limit, fetching one partition at a time."""
    result_df = stage(result_df)
    rows = islice(
        result_df.orderBy(result_df.columns).toLocalIterator(), arguments.show
    )
    for row in chain([result_df.columns], rows):
        print(*("" if value is None else value for value in row), sep="\t")
    return 0 if result_df.filter(trouble).isEmpty() else 1


def _export_result(
    result_df: DataFrame, name: str, arguments: Arguments, trouble: str = "false"
) -> int:
    """Export the sorted rows to a timestamped CSV in the output folder and print its path."""
    result_df = stage(result_df)
    sorted_df = result_df.orderBy(result_df.columns)
    print(
        export_csv(
            sorted_df, arguments.output, name, single_file=arguments.single_file
        ).path
    )
    return 0 if result_df.filter(trouble).isEmpty() else 1


def _select(spark: SparkSession, arguments: Arguments) -> int:
    """Select each dataset's latest full extract from a Parquet table of fetched listings."""
    responses_df = spark.read.parquet(arguments.responses)
    selection_df = listings.select_extracts(responses_df, arguments.dataset)
    _export_result(
        selection_df.select(listings.SELECTION_COLUMNS), "selection", arguments
    )
    return _export_result(
        listings.find_unusable_listings(responses_df),
        "unusable_listings",
        arguments,
        "true",
    )


def _land(spark: SparkSession, arguments: Arguments) -> int:
    """Copy the selected extracts from a Parquet table of served files to one folder per site."""
    selection_df = listings.select_extracts(
        spark.read.parquet(arguments.responses), arguments.dataset
    )
    landing_job = LandingJob(
        selection_df, spark.read.parquet(arguments.files), arguments.output
    )
    return _show_result(
        landing_job.finish(arguments.waves), arguments, trouble="status != 'landed'"
    )


def _build(spark: SparkSession, arguments: Arguments) -> int:
    """Load every archive in a folder into the mirror."""
    folders = {arguments.site: arguments.folder}
    loads_df = refresh.build_from_folder(
        spark, folders, arguments.mirror, arguments.detect_dialect
    )
    return _show_result(
        loads_df.drop("column_names", "column_types"), arguments, "status != 'loaded'"
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> int:
    """Reload changed archives and drop the tables of removed ones."""
    folders = {arguments.site: arguments.folder}
    changes_df = refresh.refresh_from_folder(
        spark, folders, arguments.mirror, arguments.detect_dialect
    )
    if arguments.row_counts:
        site_df = spark.range(1).select(F.lit(arguments.site).alias("site"))
        refresh.report_row_counts(
            Mirror(spark, arguments.mirror), arguments.row_counts, sites=site_df
        )
    return _show_result(changes_df, arguments, trouble=_LOAD_FAILED_CONDITION)


def _weekly(spark: SparkSession, arguments: Arguments) -> int:
    """Overwrite last week's files with the latest full extracts, count rows and refresh the mirror."""
    responses_df = spark.read.parquet(arguments.responses)
    files_df = spark.read.parquet(arguments.files)
    mirror = Mirror(spark, arguments.mirror)
    result_df = download_and_refresh(
        responses_df, files_df, arguments.folder, mirror, arguments.output
    )
    return _show_result(result_df, arguments, trouble=_LOAD_FAILED_CONDITION)


def _expired(spark: SparkSession, arguments: Arguments) -> int:
    """List the mirror's unused table folders that are past retention and can be deleted."""
    expired_df = find_expired_folders(
        Mirror(spark, arguments.mirror), timedelta(days=arguments.days)
    )
    return _export_result(expired_df, "expired_folders", arguments)


def _load_csv(spark: SparkSession, arguments: Arguments) -> int:
    """Load unpacked CSV files of any size into the mirror, parsing each file in parallel."""
    lines_df = read_lines(spark, arguments.path)
    columns_df = load_lines(Mirror(spark, arguments.mirror), lines_df, arguments.site)
    return _show_result(columns_df, arguments, trouble="dropped_records > 0")


def _query(spark: SparkSession, arguments: Arguments) -> int:
    """Export standard course reports and the results of any SQL files as timestamped CSV."""
    queries = build_standard_queries(arguments.course) if arguments.course else {}
    queries |= {path.stem: path.read_text(encoding="utf-8") for path in arguments.sql}
    if not queries:
        raise SystemExit("give at least one --course or --sql")
    mirror = Mirror(spark, arguments.mirror)
    exports = export_mirror_queries(
        mirror,
        queries,
        arguments.output,
        arguments.site,
        single_file=arguments.single_file,
    )
    for export in exports.values():
        print(export.path)
    return 0


def _reconcile(spark: SparkSession, arguments: Arguments) -> int:
    """Compare the warehouse's export folder with the hub's."""
    result = reconcile_folders(
        spark,
        {arguments.site: arguments.edw},
        {arguments.site: arguments.dhub},
        arguments.output,
        always_diff=arguments.always_diff,
        extract=arguments.extract,
        single_file=arguments.single_file,
        missing_tokens=arguments.missing or MISSING_TOKENS,
        html_sample_rows=None if arguments.html_rows < 0 else arguments.html_rows,
        html_columns=arguments.html_column or (),
    )
    _show_result(result.extraction_totals(), arguments)
    return _show_result(result.summary, arguments, trouble="failed")


def _count(spark: SparkSession, arguments: Arguments) -> int:
    """Count the CSV records in every archive in a folder."""
    archives_df = list_archives(spark, {arguments.site: arguments.folder})
    return _export_result(
        count_records(archives_df), "record_counts", arguments, "csv_members IS NULL"
    )


def _unpack(spark: SparkSession, arguments: Arguments) -> int:
    """Unpack every CSV from a folder's archives into one flat folder."""
    archives_df = list_archives(spark, {arguments.site: arguments.folder})
    return _show_result(unpack_flat(archives_df, arguments.output), arguments)


def _run(spark: SparkSession, arguments: Arguments) -> int:
    """Run a built-in query on a folder of Parquet tables and save its result and output files."""
    with temporary_settings(spark, {OUTPUT_DIR_SETTING: arguments.output}):
        result_df = get_builtin_queries()[arguments.name](spark, arguments.data_dir)
        table_path = Run.start(spark, arguments.name).folder
    result_df.write.parquet(table_path)
    print(table_path)
    return 0


# Keyword arguments for ``add_argument``, by option name.
_OPTIONS = {
    "name": {"choices": get_builtin_queries(), "metavar": "QUERY"},
    "--site": {
        "default": DEFAULT_SITE,
        "help": "the installation that the files belong to",
    },
    "--show": {
        "type": int,
        "metavar": "ROWS",
        "help": "print only so many result rows",
    },
    "--dataset": {"action": "append", "help": "only this data set; may be repeated"},
    "--waves": {"type": int, "default": 1, "help": "how often to save progress"},
    "--detect-dialect": {
        "action": "store_true",
        "help": "detect delimiter, quote and header",
    },
    "--row-counts": {
        "metavar": "FOLDER",
        "help": "also write the row count report there",
    },
    "--course": {
        "action": "append",
        "type": int,
        "help": "a course id; may be repeated",
    },
    "--sql": {
        "action": "append",
        "type": Path,
        "default": [],
        "help": "a file with one query",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write plain files, not folders of parts",
    },
    "--always-diff": {
        "action": "store_true",
        "help": "compare rows even where counts match",
    },
    "--extract": {"action": "store_true", "help": "also save the compared CSVs"},
    "--missing": {
        "action": "append",
        "help": "a token that means missing; may be repeated",
    },
    "--html-column": {
        "action": "append",
        "help": "a column that is HTML; may be repeated",
    },
    "--html-rows": {
        "type": int,
        "default": HTML_SAMPLE_ROWS,
        "help": "records to search; -1: all",
    },
    "--days": {
        "type": float,
        "default": 7,
        "help": "how long readers may still need a folder",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mirrorhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, usage: str, **kwargs) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for argument in usage.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))

    reconcile_options = (
        "--always-diff --extract --single-file --missing --html-column --html-rows"
    )
    add_command("select", _select, "responses output --dataset --single-file")
    add_command("land", _land, "responses files output --dataset --waves --show")
    add_command("build", _build, "folder mirror --site --detect-dialect --show")
    add_command(
        "refresh", _refresh, "folder mirror --site --detect-dialect --row-counts --show"
    )
    add_command("weekly", _weekly, "responses files folder mirror output --show")
    add_command("expired", _expired, "mirror output --days --single-file")
    add_command("load-csv", _load_csv, "path mirror --site --show")
    add_command("query", _query, "mirror output --site --course --sql --single-file")
    add_command(
        "reconcile", _reconcile, f"edw dhub output --site {reconcile_options} --show"
    )
    add_command("count", _count, "folder output --site --single-file")
    add_command("unpack", _unpack, "folder output --site --show")
    help_kwargs = {
        "epilog": describe_queries(),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    add_command("run", _run, "name data_dir output", **help_kwargs)
    return parser
