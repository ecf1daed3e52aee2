"""Generate a complete data folder of synthetic edge cases. Much of the data is deliberately
corrupt: skewed keys, duplicates, nulls, cycles, broken archives and unsafe names.
"""

import json
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from mirrorhouse.sources.tables import SCHEMAS
from tests.support.builders import (
    make_csv_text,
    make_csv_zip,
    make_bad_checksum_zip,
    make_zip,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

SITES = ["north", "007", "../a b/%41*[é]=", ""]
COURSES = [1234567] * 4 + [1234568, 1234569, 5, 6, 7, -8, None]
SCORES = [
    None,
    0.0,
    -0.0,
    0.1,
    1.5,
    7.0,
    7.0,
    12.25,
    1e7,
    -3.0,
    float("nan"),
    float("inf"),
]
TEXTS = [
    "",
    " ",
    "NULL",
    "Null",
    " NA",
    "n/a",
    "plain words here",
    "Plain  WORDS here ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r\n\r\n",
    "ΟΔΟΣ İstanbul ẞ",
    "\u3000wide\x1fspace\x85",
    "\U0001f600 and ～",
    "～",
    "#hash",
    "10",
    "2",
]
HTML_BODIES = [
    "<p>a</p><p>b</p>",
    "<P>A&nbsp;&amp; B</P>",
    "a &amp;lt; b &bogus; &eacute &#x2019;&#233;&#150;&hearts;",
    "<a title=\"1>0\" href='x>y'>link</a>",
    "x < a y, 1 <3",
    "<!-- <p> -->kept<script>if (a < b) { '<p>' }</script><STYLE>p > em {}</STYLE>",
    "<!DOCTYPE html><?pi x?>&lt;p&gt;text",
    "a<br/>b",
    "ab",
]
TIMESTAMPS = [
    "2024-03-10 02:30:05.9",
    "2024-03-10T02:30:05.9000000Z",
    "2024-03-09T21:30:05.900-05:00",
    "2024-11-03T01:30:00.1234567+05:30",
    "2024-01-01T00:10:00-00:30",
    "2024-02-29",
    "1500-03-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2023-02-29 00:00:00",
    " 2024-01-01",
    "2024-01-01T24:00:00",
    "2024-01-01\n",
]
NUMERIC_STRINGS = ["1", "1.0", "01.00", "-0", "0.0", "9.50", "9.5", "1e1", "10"]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "export_files": _make_export_files(rng),
        "csv_lines": _make_csv_lines(rng),
        "api_responses": _make_api_responses(rng),
        **_make_text_posts(rng),
        **_make_course_tables(rng),
    }


def _sample_rows(rng: Random, count: int, *pools: list) -> list[tuple]:
    """Generate ``count`` rows with one value from each pool, then duplicate 10% of them."""
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _make_course_tables(rng: Random) -> dict[str, list[tuple]]:
    start = datetime(2024, 3, 10, 2, 30, 5, 900001)
    times = [None] * 4 + [
        start + timedelta(hours=rng.randrange(10_000)) for _ in range(70)
    ]
    times += [
        start,
        datetime(2025, 3, 1),
        datetime(2024, 12, 1),
        datetime(1969, 12, 31, 23, 59),
    ]
    user_ids = [None, *[1] * 15, *range(-2, 40)]
    object_ids = [None, 1, 1, 1, 2, 3, 4]
    texts = [None, 'nul\0"', "cr\r", *TEXTS]
    flags = [True, False, None]
    ids = [None, *range(250)]
    unit_ids = [*COURSES, *range(20, 30)]
    nested_units = [(n, "c", "n", "Unit", n + 1, None) for n in range(29, 50)]
    thread = [
        (n, 6, 1, "t", n - 1, n, start, True, None, "re") for n in range(1000, 1070)
    ]
    roles = ["Learner"] * 5 + ["learner", "Instructor", None]
    post_pools = [
        ids,
        COURSES,
        object_ids,
        texts,
        ids + [None] * 90 + [3] * 60,
        user_ids,
        times,
        flags,
    ]
    return {
        "organizational_units": nested_units
        + _sample_rows(rng, 25, unit_ids, texts, texts, texts, unit_ids, times),
        "assignment_summary": _sample_rows(
            rng, 35, object_ids, COURSES, texts, SCORES, times
        ),
        "assignment_submissions": _sample_rows(
            rng, 900, object_ids, COURSES, user_ids, SCORES, flags, times, times, times
        ),
        "discussion_topics": _sample_rows(rng, 25, object_ids, COURSES, texts),
        "discussion_posts": thread
        + _sample_rows(rng, 300, *post_pools, SCORES, texts + HTML_BODIES),
        "user_enrollments": _sample_rows(
            rng, 220, COURSES, user_ids, roles, times, [False, *flags]
        ),
    }


def _make_text_posts(rng: Random) -> dict[str, list[tuple]]:
    ids = [None, "NULL", "", " ", "A1", "a1 ", *map(str, range(150))]
    texts = [None, *TEXTS]
    pools = [
        ids,
        ["1", "2", "nan", None],
        NUMERIC_STRINGS,
        texts + HTML_BODIES[:1],
        NUMERIC_STRINGS,
    ]
    pools += [
        [None, "NA", *TIMESTAMPS, *INVALID_TIMESTAMPS],
        ["True", "TRUE", "0"],
        NUMERIC_STRINGS,
        texts + HTML_BODIES * 2,
    ]
    dhub_rows = _sample_rows(rng, 160, *pools)
    edw_rows = [
        tuple(
            rng.choice(pool) if rng.random() < 0.08 else v
            for v, pool in zip(row, pools)
        )
        for row in rng.sample(dhub_rows, 150)
    ]
    edw_rows += [(None,) * 9, *[edw_rows[0]] * 60]

    def add_row_numbers(rows: list[tuple]) -> list[tuple]:
        return [
            (n, *row) for n, row in zip(rng.sample(range(-99, 9999), len(rows)), rows)
        ]

    return {
        "edw_posts": add_row_numbers(edw_rows),
        "dhub_posts": add_row_numbers(dhub_rows),
    }


def _make_data_sets(rng: Random) -> dict[str, tuple[list[str], list[list]]]:
    ids = ["", "1", "1", "2", "3"]
    times = ["", *TIMESTAMPS]
    flags = ["True", "false", ""]
    scores = rng.choice(
        [["1", "2"], ["1", "2.5E-2", "-0.0", "0"], [""], ["1", "1", "N/A"]]
    )
    return {
        "Assignment Submissions": (
            "DropboxId OrgUnitId SubmitterId Score FeedbackIsRead FeedbackReadDate"
            " LastSubmissionDate CompletionDate".split(),
            [ids, ids, ids, scores, flags, [""], times, ["2024-03-10", ""]],
        ),
        "Assignment Summary": (
            ["DROPBOXID", "orgunitid", "Name", "PossibleScore", "name", "site"],
            [ids, ids, TEXTS, ["10", "12.5"], ids, TEXTS],
        ),
        "Organizational Units": (
            ["OrgUnitId", "Name", "Code"],
            [ids, TEXTS, ["007", "12", "5"]],
        ),
        "Discussion Posts": (
            "OrgUnitId TopicId UserId PostId Thread IsReply DatePosted Score Body".split(),
            [ids, ids, ids, ids, TEXTS, flags, times, scores, TEXTS + HTML_BODIES],
        ),
        "Discussion Topics": (
            ["OrgUnitId", "TopicId", "Name"],
            [ids, ids, TEXTS + HTML_BODIES[:1]],
        ),
        "_Odd [Names] 100%": (
            ["source", "a.b", "`x`", "", "é (s)", "a,b"],
            [
                TEXTS,
                [str(2**63 - 1), str(-(2**63))],
                ["1", str(2**63)],
                ["1e999"],
                NUMERIC_STRINGS,
                flags,
            ],
        ),
        "2024 One Column": (["only"], [TEXTS]),
    }


def _make_data_set_text(
    rng: Random, header: list[str], rows: list[tuple], pools: list
) -> str:
    """Render one folder's version of a data set as CSV text, with random mutations."""
    table = [header, *map(list, rows)]
    mutation = rng.randrange(12)
    if mutation < 4:
        table = table[: -rng.randrange(1, 4)] + _sample_rows(
            rng, rng.randrange(4), *pools
        )
    if mutation == 3:
        table = [row[::-1] for row in table]
    elif mutation == 4:
        table = [[*row, "Extra" if row is header else "1"] for row in table[:-1]]
    elif mutation == 5:
        table[2:2] = [[], table[1][:-1], []]
    elif mutation == 6:
        table.append([*table[1], "overlong"])
    text = make_csv_text(table, lineterminator=rng.choice(["\n", "\r\n", "\r\n"]))
    return rng.choice(["", "", "\ufeff"]) + text


def _make_corrupt_files(rng: Random) -> dict[str, bytes]:
    valid_csv = "a,b\n1,x\n2,y"
    same_name_members = [("a/x.csv", "h\n1\n"), ("a/x.csv", "h\n")]
    contents = [
        b"",
        b"<html>sign in</html>",
        make_csv_zip(valid_csv)[:-30],
        make_bad_checksum_zip(valid_csv),
        make_csv_zip(b"a,b\n1,\xff\n"),
        make_csv_zip(""),
        make_csv_zip("\ufeff\r\n\n"),
        make_csv_zip("\n\na,b\n"),
        make_csv_zip('a,b\n5" disk,x\n"q"r,y\n'),
        make_csv_zip(f'a,b\n1,"{"long, " * 30_000}"\n'),
        make_zip(),
        make_zip(("notes.txt", "none")),
        make_zip(("data.csv", valid_csv), method=zipfile.ZIP_STORED),
        make_zip(("d/", ""), ("d/Z.CSV", valid_csv), *same_name_members, ("e.csv", "")),
        make_zip(("../up.csv", valid_csv)),
        make_zip(("/top.csv", valid_csv)),
        make_zip((f"./a//{'n' * 300}.csv", valid_csv)),
        *[make_csv_zip(valid_csv)] * 5,
    ]
    names = ["A B.zip", "a-b.zip", "成績.zip", ".zip", "...zip"]
    names += ["old/x.zip", "x.ZIP", "x.zip.part", *(f"Set {n}.zip" for n in range(8))]
    return {name: rng.choice(contents) for name in names if rng.random() < 0.7}


def _make_export_files(rng: Random) -> list[tuple]:
    files = []
    for site in SITES:
        data_sets = _make_data_sets(rng)
        rows = {
            name: _sample_rows(rng, 14, *pools)
            for name, (_, pools) in data_sets.items()
        }
        for folder in ("dhub_previous", "dhub_current", "edw"):
            contents = _make_corrupt_files(rng)
            for name, (header, pools) in data_sets.items():
                text = _make_data_set_text(rng, header, rows[name], pools)
                contents[f"{name}.zip"] = (
                    make_csv_zip(text) if rng.random() < 0.94 else b"cut"
                )
            for name, content in contents.items():
                modified = datetime(2025, 6, rng.randrange(1, 4))
                link = rng.choice([None, f"file/{rng.randrange(30)}"])
                files.append((site, folder, name, modified, link, content))
    removed_site_file = (
        "closed",
        "dhub_previous",
        "Users.zip",
        datetime(2025, 1, 1),
        None,
        make_csv_zip("a\n1\n"),
    )
    return [*files, removed_site_file]


def _make_csv_lines(rng: Random) -> list[tuple]:
    typed_rows = _sample_rows(
        rng, 40, ["1", "1.0", "0", "-0.0", ""], ["True", "true"], TIMESTAMPS, TEXTS
    )
    header = ["n", "flag", "at", "two\nlines"]
    fuzz_text = "".join(
        rng.choices(['"', '""', ",", ",", "\n", "\n", "\r\n", "x", "é"], k=600)
    )
    files = {
        "typed.csv": "\ufeff" + make_csv_text([header, *typed_rows, ["short"], []]),
        "noise.csv": f"a,b\n{fuzz_text}\n",
        "header only.csv": "a,b\n",
        "header-only.csv": "\ufeff\r\n\nx,x\n\ufeff\n1,2\n",
        "unclosed.csv": 'a,b\n1,2\n3,"never\nends\n',
        "blank.csv": "\n\r\n",
    }
    lines = [
        (name, line) for name, text in files.items() for line in text.split("\n")[:-1]
    ]
    line_numbers, line_no = [], -(2**45)
    for _ in lines:
        line_no += rng.choice([1, 1, 1, 7, 2**18, 2**41])
        line_numbers.append(line_no)
    return rng.sample([(n, *line) for n, line in zip(line_numbers, lines)], len(lines))


def _make_api_responses(rng: Random) -> list[tuple]:
    def sample_fields(**pools: list) -> dict:
        return {
            name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.9
        }

    def make_body(items: list) -> str:
        items.insert(rng.randrange(len(items) + 1), rng.choice([None, 7, "x", [], {}]))
        envelopes = [
            items,
            {"Items": items},
            {"Objects": items},
            {"Items": 1, "Objects": items},
        ]
        return json.dumps(rng.choice(envelopes))

    def make_dataset() -> dict:
        names = ["Users", "users", "Users ", "Quiz Objects", "../é/" * 40, "", None, 5]
        links = ["", None, 3, "list/0", *(f"extracts/{n}" for n in range(55))]
        return sample_fields(Name=names, ExtractsLink=links)

    def make_extract() -> dict:
        return sample_fields(
            BdsType=["Full", "Full", "Full", "full", "Differential", "", 1],
            CreatedDate=[*TIMESTAMPS, *TIMESTAMPS, *INVALID_TIMESTAMPS, 20240101, None],
            DownloadLink=["", {"a": 1}, *(f"file/{n}" for n in range(35))],
        )

    invalid_bodies = [
        None,
        "",
        "<html>",
        '[{"a":',
        "[] x",
        "[]]",
        "{}",
        "null",
        '"[1]"',
        "{'Items': []}",
    ]
    invalid_bodies += [
        '{"Items": [], "Objects": [{"BdsType": "Full"}]}',
        '{"items": [{}]}',
    ]
    duplicate_key_body = (
        '[{"BdsType": "x", "BdsType": "Full", "DownloadLink": "file/1"}]'
    )
    extract_bodies = [
        make_body([make_extract() for _ in range(rng.randrange(6))]) for _ in range(40)
    ]
    dataset_listings = [
        [
            make_dataset()
            | sample_fields(Full=[make_dataset(), make_dataset(), None, "x", [], {}])
            for _ in range(25)
        ]
        for _ in range(5)
    ]
    fetched_at = datetime(2024, 3, 10, 3, 30, 5, 899999)
    bodies = {
        "extracts": [*invalid_bodies, duplicate_key_body, *extract_bodies],
        "list": [*map(make_body, dataset_listings), *invalid_bodies],
    }
    return [
        (
            f"{prefix}/{n}",
            rng.choice(SITES),
            prefix.replace("list", "datasets"),
            fetched_at,
            text,
        )
        for prefix, texts in bodies.items()
        for n, text in enumerate(texts)
    ]
