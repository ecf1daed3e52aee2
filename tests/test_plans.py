"""Test physical plan properties that affect scalability, using synthetic tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mirrorhouse import storage, workspace
from mirrorhouse.operators import ordering
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.plans.exports.queries import read_archive_rows
from mirrorhouse.plans.learning import grades
from mirrorhouse.plans.mirror.refresh import load_tables
from mirrorhouse.plans.mirror.store import Mirror
from mirrorhouse.plans.reconcile.folders import reconcile
from mirrorhouse.plans.reconcile.queries import diff_with_repeats
from mirrorhouse.plans.reports import courses
from mirrorhouse.plans.reports.queries import POST_TABLES
from mirrorhouse.session import temporary_settings
from mirrorhouse.sources.records import unpack_archives
from mirrorhouse.sources.tables import read_archives, read_tables
from tests.support import odd_tables
from tests.support.compare import get_executed_plan


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_tables.write_tables(tables_dir, odd_tables.make_tables(0))
    return str(tables_dir)


@pytest.fixture
def as_if_large(spark):
    """Set thresholds so Spark plans small tables as if they were too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with temporary_settings(spark, settings):
        yield


def test_posts_report_pushes_down_course_filter_and_prunes_body_column(
    spark, tables, capsys, monkeypatch
):
    # Disable staging so the scans of the two small tables appear in the same plan.
    monkeypatch.setattr(courses, "stage", lambda df: df)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        report = courses.posts(
            *read_tables(spark, tables, *POST_TABLES), courses=[1234567, 6]
        )
        plan = get_executed_plan(report, capsys)
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(orgunitid", plan)) == 3
    assert "body" not in plan


def test_html_diff_uses_one_shuffle_and_no_python_udfs(spark, tables, capsys):
    plan = get_executed_plan(diff_with_repeats(spark, tables), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_reading_records_needs_no_shuffle_or_broadcast(spark, tables, capsys):
    assert "Exchange" not in get_executed_plan(read_archive_rows(spark, tables), capsys)


def test_load_tables_writes_blocks_without_shuffle(spark, tables, tmp_path, capsys):
    unpacked = unpack_archives(read_archives(spark, tables, "edw"))
    plan = get_executed_plan(
        load_tables(Mirror(spark, str(tmp_path)), unpacked), capsys
    )
    assert "Exchange hashpartitioning" not in plan.partition("MapInArrow")[2]


def test_diff_uses_one_hash_and_one_range_exchange(
    spark, tables, tmp_path, capsys, monkeypatch
):
    plans = []
    original_checkpoint = ordering.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    result = reconcile(
        read_archives(spark, tables), "edw", "dhub_current", str(tmp_path)
    )
    assert re.findall(r"Exchange (\w+)partitioning", *plans) == ["range", "hash"]
    assert "Exchange hash" not in get_executed_plan(result.differences(), capsys)


def skewed_course(spark):
    """Build skewed course tables where one assignment has a third of the submissions."""
    key_expr = "if(id % 3 = 0, 0, id % 1000)"
    date_columns = ["feedbackreaddate", "lastsubmissiondate", "completiondate"]
    submissions = spark.range(0, 120_000, 1, 8).selectExpr(
        f"{key_expr} AS orgunitid",
        f"{key_expr} AS dropboxid",
        "id AS submitterid",
        "rand(1) AS score",
        "true AS feedbackisread",
        *(f"TIMESTAMP_NTZ '2024-01-01' AS {name}" for name in date_columns),
    )
    units = spark.range(1000).selectExpr("id AS orgunitid", "string(id) AS name")
    summary = units.selectExpr("*", "orgunitid AS dropboxid", "10D AS possiblescore")
    return submissions, summary, units.withColumn("code", F.col("name"))


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_to_own_aggregate_uses_skew_join(spark, capsys):
    submissions, _, _ = skewed_course(spark)
    joined = lookup_join(
        submissions, submissions.groupBy("orgunitid").count(), "orgunitid"
    )
    assert "skew=true" in get_executed_plan(
        joined.groupBy("orgunitid").max("score", "count"), capsys
    )


@pytest.mark.usefixtures("as_if_large")
def test_assignments_report_and_quantiles_use_skew_join(spark, capsys):
    submissions, summary, units = skewed_course(spark)
    assert "skew=true" in get_executed_plan(
        courses.assignments(submissions, summary, units), capsys
    )
    quantiles = grades.estimate_score_quantiles(submissions, summary, {"p50": 0.5})
    assert "skew=true" in get_executed_plan(quantiles, capsys)


def test_stage_writes_to_configured_checkpoint_dir(spark):
    [path] = workspace.stage(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_space_removes_only_files_staged_in_its_scope(spark):
    outer_df = workspace.stage(spark.range(3))
    with pytest.raises(KeyError), workspace.scratch_space():
        [scratch_file] = workspace.stage(spark.range(0, 1, 1, 1)).inputFiles()
        assert storage.exists(scratch_file)
        raise KeyError
    assert not storage.exists(scratch_file)
    assert outer_df.count() == 3


def test_staged_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    @workspace.staged_result
    def run_job():
        intermediate_df = workspace.stage(spark.range(0, 3, 1, 1))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert run_job().count() == 2 and not storage.exists(*intermediate_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
