"""Tests for column functions on hand-picked and generated values. All text is synthetic."""

import csv
import html
from decimal import Decimal
from html.entities import html5
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from mirrorhouse.functions import fields, markup, names, text, times, types
from mirrorhouse.session import temporary_settings
from tests.support import values
from tests.support.builders import make_csv_text
from tests.support.odd_tables import HTML_BODIES, TEXTS


@pytest.fixture
def apply(spark):
    """Provide a helper that applies a column function to strings and returns {input: result}."""

    def run(column_fn, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], "value string")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return run


def test_fold_text_collapses_exactly_unicode_whitespace(apply):
    inputs = [
        f"a{chr(codepoint)}{chr(codepoint)}b" for codepoint in [*range(0x3100), 0xFEFF]
    ]
    normalized = apply(text.fold_text, inputs)
    collapsed = {value for value in inputs if normalized[value] == "a b"}
    assert collapsed == {value for value in inputs if value[1].isspace()}


def test_null_tokens_match_exactly_without_trimming(apply):
    expected = {"NULL": "", "Null": "null", " NA": "na", "n/a": "", None: ""}
    expected["Two   Words"] = "two words"
    assert apply(text.normalize_text, expected) == expected


def test_canonical_numbers_match_iff_numerically_equal(apply):
    integer_parts = ["0", "00", "1", "010", "10", "9" * 50]
    parts = product(["", "-"], integer_parts, ["", ".0", ".10", ".01", ".100"])
    actual = apply(text.canonical_number, ["".join(number) for number in parts])
    assert all(
        Decimal(value) == Decimal(canonical) for value, canonical in actual.items()
    )
    assert len(set(actual.values())) == len(set(map(Decimal, actual)))
    invalid_inputs = ["1e1", " 1", "1.", ".5", "+1", "1\n"]
    assert set(apply(text.canonical_number, invalid_inputs).values()) == {None}


def test_html_to_text(apply):
    expected = {
        "<P>A</P><p>b</p>": "ab",
        "<p>A&nbsp;&amp; B</p>": "a & b",
        "x < a y": "x < a y",
        "<p>1 < 3</p>": "1 < 3",
        '<a title="1>0">X</a>': "x",
        "<p don't>it's</p>": "it's",
        "&amp;lt; &lt;b&gt;": "&lt; <b>",
        "&nosuch; &notaname; &#; & &": "&nosuch; &notaname; &#; & &",
        "&#0;&#xD800;&#99999999999999999999;": "\ufffd" * 3,
        "a<!-- > -->b<![CDATA[c]]><?d?>e": "abe",
        "a<script x='>'>b</style></scripts></SCRIPT >c<scripts>d": "acd",
        "a<style/>b": "ab",
        "cut <b off": "cut <b off",
        None: "",
    }
    assert apply(markup.html_to_text, expected) == expected


def test_html_to_text_matches_stdlib_parser_on_random_markup(apply):
    rng = Random(1)
    inputs = [" ".join(rng.choices(HTML_BODIES + TEXTS, k=4)) for _ in range(3000)]
    assert apply(markup.html_to_text, inputs) == dict(
        zip(inputs, map(values.html_text, inputs))
    )


def test_decodes_named_and_numeric_entities(apply):
    codepoints = [*range(32, 127), *range(128, 300), 0x2019, 0xFEFF, 0x1F600]
    inputs = [f"x&{name} y" for name in html5]
    inputs += [
        f"&#{codepoint};&#x{codepoint:X};&#X00{codepoint:x} z"
        for codepoint in codepoints
    ]
    assert apply(markup.decode_entities, inputs) == dict(
        zip(inputs, map(html.unescape, inputs))
    )


def test_pathological_markup_avoids_stack_overflow_and_quadratic_time(apply):
    inputs = ["<a " + 'x="y" ' * 200_000 + ">z", "<a " * 300_000]
    inputs += ["<!--" * 300_000, "<script>" * 99_999]
    lengths = apply(lambda value: F.length(markup.html_to_text(value)), inputs)
    assert [lengths[value] for value in inputs] == [1, 899_999, 1_200_000, 0]


def test_looks_like_html(apply):
    expected = {"<P>": True, "x < a y": True, "<\xa0div ": True}
    expected |= {"<br/>": False, "<b>": False, None: None}
    assert apply(markup.looks_like_html, expected) == expected


def test_parse_time_validates_dates_times_and_offsets(apply):
    years = ["0000", "0004", "1900", "2000", "2023", "2024", "2100"]
    days = [0, 1, *range(28, 33)]
    inputs = [f"{y}-{m:02d}-{d:02d}" for y in years for m in range(14) for d in days]
    time_parts = ["T02:30:05", " 23:59:59.99999999", ""]
    time_parts += ["T24:00:00", "T01:60:00", "T01:02:60", "T01:02"]
    offsets = ["", "Z", "z", "+05:30", "-00:30", "+23:59", "+24:00", "+0530", " ", "\n"]
    inputs += [
        f"2024-03-10{time_part}{offset}"
        for time_part in time_parts
        for offset in offsets
    ]
    assert apply(times.parse_time, inputs) == {
        value: values.instant(value) for value in inputs
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_spreadsheet_time_truncates_fractional_seconds_and_ignores_dst(
    spark, apply, zone
):
    expected = {
        "2024-03-10 02:30:05.9": "03/10/2024 02:30:05",
        "0033-01-02": "01/02/0033 00:00:00",
    }
    expected["9999-12-31T23:00:00-02:00"] = "01/01/+10000 01:00:00"
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = apply(
            lambda value: times.format_spreadsheet_time(times.parse_time(value)),
            expected,
        )
    assert actual == expected


def test_infers_type_of_single_value(apply):
    inputs = ["tRuE", "0", "-0", "007", "1.5", "00.5", "1e5", "1E+5"]
    inputs += ["1.", "+1", " 1", "1\n", "１", "-"]
    inputs += [
        str(sign * 2**63 + offset) for sign in (1, -1) for offset in (-1, 0)
    ] + ["9" * 40 + ".5"]
    inputs += [
        "2024-02-29",
        "2024-02-30",
        "2024-02-29T01:02:03Z",
        "03:04:05",
        "NaN",
        "N/A",
        "yes",
    ]
    actual = apply(
        lambda value: types.preferred_type_name(types.compatible_type_bits(value)),
        inputs,
    )
    assert actual == {value: values.infer_column_type([value]) for value in inputs}


@pytest.mark.parametrize(("delimiter", "quote"), [(",", '"'), ("|", "'"), ("\t", '"')])
def test_split_fields_round_trips_csv_rows(apply, delimiter, quote):
    rng = Random(1)
    tokens = ["a", " ", "\\", "\n", "\r", "$1", "é", delimiter, quote]

    def make_random_field() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    rows = [
        [make_random_field() for _ in range(rng.randint(1, 4))] for _ in range(2000)
    ]
    expected = {
        make_csv_text([row], delimiter=delimiter, quotechar=quote)[:-2]: row
        for row in rows
    }
    assert (
        apply(lambda record: fields.split_fields(record, delimiter, quote), expected)
        == expected
    )


def test_count_fields_matches_split_fields_with_stray_quotes(apply):
    records = ["".join(chars) for chars in product('",a\n', repeat=6)]
    expected = apply(lambda record: F.size(fields.split_fields(record)), records)
    assert apply(fields.count_fields, records) == expected


def test_long_records_avoid_stack_overflow_and_quadratic_time(apply):
    inputs = [
        '"' + 'a""' * 300_000 + '",b',
        '"x",' * 200_000 + '"open',
        "y" * 900_000 + '"',
    ]
    field_counts = apply(lambda record: F.size(fields.split_fields(record)), inputs)
    strictly_quoted = apply(fields.is_strictly_quoted, inputs)
    assert [field_counts[value] for value in inputs] == [2, 200_001, 1]
    assert [strictly_quoted[value] for value in inputs] == [True, False, False]


def test_join_fields_round_trips_through_csv_reader(apply):
    inputs = ['a,"b,c","d""e"', '"x\r\ny", z ,', '"cr\r",\\']
    actual = apply(
        lambda record: fields.join_fields(fields.split_fields(record)), inputs
    )
    assert list(csv.reader(actual.values())) == list(csv.reader(actual))


def test_table_names(apply):
    expected = {
        "Course Access Log.zip": "course_access_log",
        "Users (1).zip": "users_1",
        "Café.v2.zip": "caf_v2",
        "2024 Grades.zip": "2024_grades",
        "成績.zip": "",
    }
    assert apply(names.table_name, expected) == expected


def test_folder_name_encoding_is_path_safe_and_reversible(apply):
    inputs = [
        "site1",
        "",
        ".",
        "..",
        "a/b",
        "~",
        "%2F",
        "a b+c",
        "*[x]{y}?",
        "é成",
        "k=v:1",
    ]
    encoded = apply(names.to_folder_name, inputs)
    assert encoded["site1"] == "site1"
    for name in encoded.values():
        assert name and name[0] != "." and not {*name} & {*"/%*[]{}?=:"}
    assert apply(names.from_folder_name, encoded.values()) == {
        v: k for k, v in encoded.items()
    }
