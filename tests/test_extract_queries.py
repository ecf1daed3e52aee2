"""Test the listing queries against a reference implementation built on the json module."""

import hashlib
import json
from datetime import datetime, timedelta
from types import SimpleNamespace

from mirrorhouse.plans.extracts import queries
from mirrorhouse.streaming.queries import stream_latest_full_extracts
from tests.support import exports, values
from tests.support.compare import assert_rows_equal, table_rows


def parse_response_items(response) -> list | None:
    try:
        document = json.loads(response.body)
    except (TypeError, ValueError):
        return None
    nested = (
        [document.get("Items"), document.get("Objects")]
        if isinstance(document, dict)
        else []
    )
    return next((value for value in [document, *nested] if isinstance(value, list)), [])


def field(item, name, expected_type=str):
    value = item.get(name) if isinstance(item, dict) else None
    return value if isinstance(value, expected_type) else None


def iter_datasets(data_dir):
    for response in table_rows(data_dir, "api_responses"):
        items = parse_response_items(response) if response.kind == "datasets" else None
        for item_no, item in enumerate(items or [], start=1):
            from_full = field(item, "Full", dict) is not None
            source = item["Full"] if from_full else item
            name = field(source, "Name") or "Unnamed Dataset"
            link = field(source, "ExtractsLink")
            yield response.link, item_no, response.site, from_full, name, link or None


def parse_extracts(response):
    extracts = [
        SimpleNamespace(
            number=item_no,
            kind=field(item, "BdsType"),
            created=values.instant(field(item, "CreatedDate")),
            link=field(item, "DownloadLink") or None,
            rank=None,
        )
        for item_no, item in enumerate(parse_response_items(response) or [], start=1)
    ]
    full_extracts = [extract for extract in extracts if extract.kind == "Full"]
    full_extracts.sort(
        key=lambda extract: extract.created or datetime.min, reverse=True
    )
    for rank, extract in enumerate(full_extracts, start=1):
        extract.rank = rank
    return extracts


def expected_extract_selection(data_dir):
    responses = {
        response.link: response for response in table_rows(data_dir, "api_responses")
    }
    for listing, item_no, site, _, name, link in iter_datasets(data_dir):
        response = responses.get(link)
        extracts = parse_extracts(response) if response else []
        latest_full = next((extract for extract in extracts if extract.rank == 1), None)
        checks = {
            "no_extracts_link": link is None,
            "error": response is None or parse_response_items(response) is None,
            "no_extracts": not extracts,
            "no_full_extract": latest_full is None,
            "no_download_link": latest_full and latest_full.link is None,
        }
        status = next(
            (status for status, applies in checks.items() if applies), "selected"
        )
        extract_fields = (
            (latest_full.created, latest_full.link)
            if status == "selected"
            else (None, None)
        )
        row = (listing, item_no, name, status, *extract_fields)
        yield SimpleNamespace(
            row=row, site=site, name=name, link=extract_fields[1], response=response
        )


def test_flatten_dataset_listings(spark, data_dir):
    assert_rows_equal(
        queries.flatten_dataset_listings(spark, data_dir), iter_datasets(data_dir)
    )


def test_flatten_extract_listings(spark, data_dir):
    expected = [
        (response.link, e.number, e.kind, e.created, e.link, e.rank)
        for response in table_rows(data_dir, "api_responses")
        if response.kind == "extracts"
        for e in parse_extracts(response)
    ]
    assert_rows_equal(queries.flatten_extract_listings(spark, data_dir), expected)


def test_select_latest_full_extracts(spark, data_dir):
    expected = [selection.row for selection in expected_extract_selection(data_dir)]
    assert_rows_equal(queries.select_latest_full_extracts(spark, data_dir), expected)


def test_select_listed_full_extracts(spark, data_dir):
    core_datasets = queries.CORE_DATASETS
    expected = [
        selection.row
        for selection in expected_extract_selection(data_dir)
        if selection.name in core_datasets
    ]
    assert_rows_equal(queries.select_listed_full_extracts(spark, data_dir), expected)


def test_stream_latest_full_extracts(spark, data_dir):
    expected = [selection.row for selection in expected_extract_selection(data_dir)]
    assert_rows_equal(stream_latest_full_extracts(spark, data_dir), expected)


def test_extract_freshness(spark, data_dir):
    downloaded = {
        (a.site, a.download_link) for a in exports.archives(data_dir, "dhub_current")
    }
    expected = []
    for selection in expected_extract_selection(data_dir):
        listing, item_no, name, status, created, link = selection.row
        if status == "selected":
            created_times = [
                e.created for e in parse_extracts(selection.response) if e.created
            ]
            age_hours = created and (
                selection.response.fetched_at - created
            ) // timedelta(hours=1)
            newer_count = created and sum(time > created for time in created_times)
            is_downloaded = (selection.site, link) in downloaded
            expected.append(
                (
                    listing,
                    item_no,
                    selection.site,
                    name,
                    created,
                    age_hours,
                    newer_count,
                    is_downloaded,
                )
            )
    assert_rows_equal(queries.extract_freshness(spark, data_dir), expected)


def test_land_selected_extracts(spark, data_dir):
    contents, dataset_names = {}, {}
    for file in sorted(
        table_rows(data_dir, "export_files"), key=lambda f: (f.folder, f.file_name)
    ):
        contents.setdefault((file.site, file.download_link), file.content)
    for selection in sorted(expected_extract_selection(data_dir), key=lambda s: s.name):
        if selection.link:
            dataset_names.setdefault((selection.site, selection.link), selection.name)
    expected = [
        (
            (
                *key,
                name,
                "landed",
                len(contents[key]),
                hashlib.md5(contents[key]).hexdigest(),
            )
            if key in contents
            else (*key, name, "unavailable", None, None)
        )
        for key, name in dataset_names.items()
    ]
    result = queries.land_selected_extracts(spark, data_dir)
    assert_rows_equal(result.drop("saved_as"), expected)
    rows = result.collect()
    saved = [(row.site, row.saved_as) for row in rows if row.status == "landed"]
    assert (
        len(set(saved)) == len(saved) == sum(row.saved_as is not None for row in rows)
    )
    assert all(name.endswith(".zip") and "/" not in name for _, name in saved)
