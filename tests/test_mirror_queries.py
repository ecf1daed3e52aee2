"""Test the mirror load and report queries against in-memory reference implementations."""

from collections import Counter, defaultdict

from mirrorhouse.plans.mirror import queries
from mirrorhouse.plans.reports import queries as reports
from mirrorhouse.streaming.queries import stream_archive_loads
from tests.support import values
from tests.support.compare import assert_rows_equal
from tests.support.exports import (
    archives,
    archives_by_pair,
    loaded_archives,
    readable,
    archives_after_refresh,
)
from tests.test_extract_queries import expected_extract_selection


def test_build_mirror(spark, data_dir):
    expected = []
    for a in archives(data_dir, "dhub_current"):
        metadata = (
            (len(a.well_formed), a.header, a.types)
            if a.load_status == "loaded"
            else [None] * 3
        )
        expected.append((*a.pair, a.table_name, a.load_status, *metadata))
    assert_rows_equal(queries.build_mirror(spark, data_dir), expected)


def expected_second_refresh(data_dir):
    previous = archives_by_pair(data_dir, "dhub_previous")
    current = archives_by_pair(data_dir, "dhub_current")
    initial = loaded_archives(data_dir, "dhub_previous")
    final = archives_after_refresh(data_dir)
    for pair, archive in (previous | current).items():
        if pair not in current:
            action = "removed"
        elif archive.load_status != "loaded":
            action = archive.load_status
        elif pair not in previous:
            action = "new"
        elif previous[pair].md5 != archive.md5:
            action = "changed"
        else:
            action = "skipped" if pair in initial else "table_missing"
        old_count = len(initial[pair].well_formed) if pair in initial else 0
        new_count = len(final[pair].well_formed) if pair in final else None
        delta = (
            new_count - old_count
            if action in ("new", "changed", "table_missing")
            else None
        )
        yield *pair, archive.table_name, action, old_count, new_count, delta


def test_refresh_mirror(spark, data_dir):
    assert_rows_equal(
        queries.refresh_mirror(spark, data_dir), expected_second_refresh(data_dir)
    )


def test_refresh_mirror_after_stop(spark, data_dir):
    tables = archives_after_refresh(data_dir).values()
    expected = [
        (a.site, a.table_name, a.file_name, a.md5, len(a.well_formed)) for a in tables
    ]
    assert_rows_equal(queries.refresh_mirror_after_stop(spark, data_dir), expected)


def test_mirror_row_count_report(spark, data_dir):
    expected = [
        (site, table, row_count, delta is not None)
        for site, _, table, _, _, row_count, delta in expected_second_refresh(data_dir)
        if row_count is not None
    ]
    assert_rows_equal(queries.mirror_row_count_report(spark, data_dir), expected)


def test_clean_up_mirror(spark, data_dir):
    current = archives_by_pair(data_dir, "dhub_current")
    expected = []
    reloaded = {
        row[:2] for row in expected_second_refresh(data_dir) if row[-1] is not None
    }
    for a in [
        *loaded_archives(data_dir, "dhub_previous").values(),
        *map(current.get, reloaded),
    ]:
        is_replaced = a.folder == "dhub_previous" and a.pair in reloaded
        state = (
            "replaced" if is_replaced else "current" if a.pair in current else "dropped"
        )
        row_count = len(a.well_formed)
        expected.append(
            (*a.key, a.table_name, state, row_count, row_count * (state == "current"))
        )
    assert_rows_equal(queries.clean_up_mirror(spark, data_dir), expected)


def test_download_then_refresh(spark, data_dir):
    current = sorted(archives(data_dir, "dhub_current"), key=lambda a: a.file_name)
    archives_by_link = {
        (a.site, a.download_link): a for a in current if a.download_link
    }
    links = {
        (extract.site, extract.link) for extract in expected_extract_selection(data_dir)
    }
    downloaded = {a.pair: a for link, a in archives_by_link.items() if link in links}
    previous = archives_by_pair(data_dir, "dhub_previous")
    initial = loaded_archives(data_dir, "dhub_previous")
    name_counts = Counter(
        (a.site, a.table_name) for a in (previous | downloaded).values()
    )
    expected = []
    for pair, a in (previous | downloaded).items():
        checks = {
            "bad_name": not a.table_name or name_counts[a.site, a.table_name] > 1,
            a.status: a.status != "readable",
            "new": pair not in previous,
            "changed": pair in previous and previous[pair].md5 != a.md5,
            "table_missing": pair not in initial,
        }
        action = next(
            (action for action, applies in checks.items() if applies), "skipped"
        )
        old_count = len(initial[pair].well_formed) if pair in initial else None
        new_count = (
            len(a.well_formed)
            if action in ("new", "changed", "table_missing")
            else old_count
        )
        metadata = pair in downloaded, a.counted_records, a.table_name
        expected.append((*pair, *metadata, action, old_count or 0, new_count))
    assert_rows_equal(queries.download_then_refresh(spark, data_dir), expected)


def test_union_sites_by_name(spark, data_dir):
    tables = defaultdict(list)
    for archive in loaded_archives(data_dir, "dhub_current").values():
        tables[archive.table_name].append(archive)
    expected = []
    for table, sources in tables.items():
        row_count = sum(len(a.well_formed) for a in sources)
        for name in {raw_name.lower() for a in sources for raw_name in a.header}:
            columns = [
                texts for a in sources if (texts := a.column_named(name)) is not None
            ]
            texts = [text for column in columns for text in column if text]
            data_type = values.infer_column_type(texts)
            expected.append(
                (
                    table,
                    name,
                    len(columns),
                    data_type,
                    row_count,
                    row_count - len(texts),
                )
            )
    assert_rows_equal(queries.union_sites_by_name(spark, data_dir), expected)


def test_stream_archive_loads(spark, data_dir):
    versions = readable(data_dir, "dhub_previous") + readable(data_dir, "dhub_current")
    latest = {a.pair: a for a in sorted(versions, key=lambda a: a.modified_at)}
    expected = [(*a.pair, a.folder, a.md5, len(a.well_formed)) for a in latest.values()]
    assert_rows_equal(stream_archive_loads(spark, data_dir), expected)


def site_rows(tables, table_name, **schema):
    """Yield a table's rows as (site, *values) for sites where all columns exist and are castable."""
    for archive in (a for a in tables.values() if a.table_name == table_name):
        columns = [
            (archive.column_named(name), data_type)
            for name, data_type in schema.items()
        ]
        if all(
            c is not None and all(values.is_castable(t, data_type) for t in c if t)
            for c, data_type in columns
        ):
            typed_columns = [
                [values.typed(text, data_type) for text in column]
                for column, data_type in columns
            ]
            yield from ((archive.site, *row) for row in zip(*typed_columns))


def index(rows, width):
    rows_by_key = defaultdict(list)
    for row in rows:
        if None not in row[:width]:
            rows_by_key[row[:width]].append(row[width:])
    return rows_by_key


def index_org_units(tables):
    schema = {"orgunitid": "bigint", "code": "string", "name": "string"}
    return index(site_rows(tables, "organizational_units", **schema), 2)


def test_archives_to_assignments_report(spark, data_dir):
    tables = loaded_archives(data_dir, "dhub_current")
    key_schema = {"orgunitid": "bigint", "dropboxid": "bigint"}
    summary = site_rows(
        tables,
        "assignment_summary",
        **key_schema,
        name="string",
        possiblescore="double",
    )
    assignments = index(summary, 3)
    units = index_org_units(tables)
    value_schema = {
        "submitterid": "bigint",
        "score": "double",
        "feedbackisread": "boolean",
    }
    date_columns = ["feedbackreaddate", "lastsubmissiondate", "completiondate"]
    value_schema |= dict.fromkeys(date_columns, "timestamp")
    submissions = site_rows(
        tables, "assignment_submissions", **key_schema, **value_schema
    )
    expected = [
        (
            site,
            course,
            *unit,
            dropbox_id,
            name,
            user,
            score,
            max_score,
            is_read,
            *map(values.spreadsheet, dates),
        )
        for site, course, dropbox_id, user, score, is_read, *dates in submissions
        for name, max_score in assignments[site, course, dropbox_id]
        for unit in units[site, course]
    ]
    assert_rows_equal(reports.archives_to_assignments_report(spark, data_dir), expected)


def test_refresh_then_posts_report(spark, data_dir):
    tables = archives_after_refresh(data_dir)
    key_schema = {"orgunitid": "bigint", "topicid": "bigint"}
    topics = index(
        site_rows(tables, "discussion_topics", **key_schema, name="string"), 3
    )
    units = index_org_units(tables)
    value_schema = {"thread": "string", "postid": "bigint", "dateposted": "timestamp"}
    value_schema |= {"isreply": "boolean", "score": "double", "userid": "bigint"}
    posts = site_rows(tables, "discussion_posts", **key_schema, **value_schema)
    expected = [
        (
            site,
            course,
            *unit,
            *topic,
            thread,
            post_id,
            values.spreadsheet(posted_at),
            *rest,
        )
        for site, course, topic_id, thread, post_id, posted_at, *rest in posts
        for topic in topics[site, course, topic_id]
        for unit in units[site, course]
    ]
    assert_rows_equal(reports.refresh_then_posts_report(spark, data_dir), expected)
