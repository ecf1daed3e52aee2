"""Test the report queries that have no dedicated DuckDB reference query."""

import re

import pytest
from pyspark.errors import PySparkException

from mirrorhouse.plans.reports import queries
from mirrorhouse.plans.reports.named import export_queries
from mirrorhouse.statements import read_statement
from tests.support import values
from tests.support.compare import assert_rows_equal, run_sql, table_rows


def test_html_to_text(spark, data_dir):
    posts = table_rows(data_dir, "discussion_posts")
    expected = [(post.postid, values.html_text(post.body)) for post in posts]
    assert_rows_equal(queries.html_to_text(spark, data_dir), expected)


def test_posts_report_all_courses(spark, data_dir):
    sql = """
        SELECT orgunitid, code, u.name, t.name, thread, postid,
               strftime(dateposted, '%m/%d/%Y %H:%M:%S'), isreply, score, userid, body
        FROM discussion_posts
        JOIN discussion_topics t USING (orgunitid, topicid)
        JOIN organizational_units u USING (orgunitid)"""
    expected = [
        (*row, values.html_text(body))
        for *row, body in run_sql(data_dir, sql).fetchall()
    ]
    assert_rows_equal(queries.posts_report_all_courses(spark, data_dir), expected)


def test_spreadsheet_dates(spark, data_dir):
    expected = []
    for post in table_rows(data_dir, "edw_posts"):
        timestamp = values.instant(post.dateposted)
        status = (
            "ok"
            if timestamp
            else "missing" if values.is_missing(post.dateposted) else "invalid"
        )
        expected.append((post.row_no, status, timestamp, values.spreadsheet(timestamp)))
    assert_rows_equal(queries.spreadsheet_dates(spark, data_dir), expected)


def test_run_named_queries(spark, data_dir):
    export_summaries = queries.run_named_queries(spark, data_dir).collect()
    timestamp = re.search(r"\d{8}_\d{6}", export_summaries[0].export_name)[0]
    expected = []
    for query_no, name in enumerate(["assignments", "posts"], start=1):
        report = run_sql(data_dir, read_statement(f"{name}_report"))
        header = ",".join(column[0] for column in report.description)
        expected.append(
            (name, query_no, f"{name}_{timestamp}.csv", header, len(report.fetchall()))
        )
    assert_rows_equal(export_summaries, expected)


def test_named_queries_handle_single_column_duplicate_names_and_no_queries(
    spark, data_dir
):
    named_queries = {
        "lone": "SELECT score FROM discussion_posts",
        "namesakes": "SELECT postid AS id, userid AS id, topicid AS ID FROM discussion_posts",
    }
    [[post_count]] = run_sql(
        data_dir, "SELECT count(*) FROM discussion_posts"
    ).fetchall()
    export_summaries = queries.run_named_queries(spark, data_dir, named_queries).select(
        "header", "row_count"
    )
    assert_rows_equal(
        export_summaries, [("score", post_count), ("id,id,ID", post_count)]
    )
    assert queries.run_named_queries(spark, data_dir, {}).collect() == []


def test_strftime_formats_supported_directives_and_rejects_others(spark, tmp_path):
    def format_timestamp(name: str, date_format: str) -> str:
        sql = f"SELECT strftime('{date_format}', TIMESTAMP '2024-02-03 04:05:06') AS t"
        return (
            export_queries(spark, {name: sql}, {}, str(tmp_path))[name].read().first().t
        )

    assert format_timestamp("known", "%j|%-d|%%Y|%%%Y") == "034|3|%Y|%2024"
    with pytest.raises(PySparkException, match="does not support"):
        format_timestamp("unknown", "%Y %U")
