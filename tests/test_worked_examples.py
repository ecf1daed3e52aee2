"""Tests against hand-computed results for a small synthetic site with nulls, duplicates and ties."""

from datetime import date, datetime

import pytest

from mirrorhouse.catalog import get_builtin_queries
from mirrorhouse.statements import list_statement_names
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables

ART, DANCE = 1234567, 5
MONDAY = date(2024, 1, 8)
NEXT_MONDAY = date(2024, 1, 15)
MORNING = datetime(2024, 1, 8, 9)
MIDNIGHT = datetime(2024, 1, 8, 23, 59, 59)
DUE = datetime(2024, 1, 10)
LATE = datetime(2024, 1, 15, 13, 5, 9, 900_000)

TABLES = {
    "organizational_units": [
        (9, "top", None, None, None, None),
        (ART, "007", "Art", "Course", 9, None),
        (DANCE, "d1", "Dance", "Course", 9, None),
        (DANCE, "d2", "Dance", "Course", ART, None),
        (None, "x", "Lost", None, 9, None),
    ],
    "assignment_summary": [
        (1, ART, "Essay", 10.0, DUE),
        (1, ART, "Redone", 20.0, MORNING),
        (2, ART, None, 0.0, None),
        (1, DANCE, "Step", 4.0, None),
        (None, ART, "Void", 5.0, None),
    ],
    "assignment_submissions": [
        *[(1, ART, 7, 8.0, True, LATE, DUE, None)] * 2,
        (1, ART, 7, 6.0, False, None, DUE, None),
        (1, ART, 8, None, None, None, LATE, None),
        (2, ART, 7, 3.0, None, None, None, DUE),
        (1, DANCE, None, 1.0, None, None, None, None),
        (3, None, 7, 1.0, None, None, DUE, None),
    ],
    "discussion_topics": [
        (1, ART, "Intro"),
        (1, ART, "Intro"),
        (2, ART, None),
        (None, ART, "x"),
    ],
    "discussion_posts": [
        *[(1, ART, 1, 'Hi, "all"', None, 7, MORNING, False, None, "")] * 2,
        (2, ART, 1, None, 1, 8, MIDNIGHT, True, 1.5, None),
        (3, ART, 1, " a\nb", None, 6, None, False, None, "<p>x</p>\r\n"),
        (4, ART, None, "t", 99, None, LATE, True, None, "x"),
        (5, DANCE, 1, "t", 5, 7, MORNING, True, None, "x"),
        (None, 77, 1, "t", 2, 7, None, None, None, None),
    ],
    "user_enrollments": [
        *[(ART, 7, "Learner", None, False)] * 2,
        (ART, 8, "Learner", None, None),
        (ART, 6, "Instructor", None, False),
        (DANCE, 7, "Learner", None, False),
        (DANCE, 8, "Learner", None, False),
        (DANCE, 8, "Auditor", None, True),
        (None, 7, "Learner", None, False),
    ],
    "csv_lines": [
        (30, "a.csv", 'lines"'),
        (10, "a.csv", "n,note"),
        (20, "a.csv", '1,"two'),
        (40, "a.csv", ""),
        (41, "a.csv", "2"),
        (42, "a.csv", "2"),
        (50, "b.csv", "n"),
        (51, "b.csv", '"never'),
        (52, "b.csv", "closed"),
    ],
    "export_files": [
        ("s", "edw", name, DUE, None, content)
        for name, content in {
            "Users (1).zip": b"abc",
            "users-1.zip": b"",
            "_2024.zip": b"abc",
            "é.zip": b"",
            "no.ZIP": b"",
            "in/ner.zip": b"",
        }.items()
    ],
}

DUE_TEXT = "01/10/2024 00:00:00"
LATE_TEXT = "01/15/2024 13:05:09"
ART_SUBMISSIONS = [
    *[(ART, "007", "Art", 1, "Essay", 7, 8.0, 10.0, True, LATE_TEXT, DUE_TEXT, None)]
    * 2,
    *[(ART, "007", "Art", 1, "Redone", 7, 8.0, 20.0, True, LATE_TEXT, DUE_TEXT, None)]
    * 2,
    (ART, "007", "Art", 1, "Essay", 7, 6.0, 10.0, False, None, DUE_TEXT, None),
    (ART, "007", "Art", 1, "Redone", 7, 6.0, 20.0, False, None, DUE_TEXT, None),
    (ART, "007", "Art", 1, "Essay", 8, None, 10.0, None, None, LATE_TEXT, None),
    (ART, "007", "Art", 1, "Redone", 8, None, 20.0, None, None, LATE_TEXT, None),
    (ART, "007", "Art", 2, None, 7, 3.0, 0.0, None, None, None, DUE_TEXT),
]
ALL_SUBMISSIONS = [
    *ART_SUBMISSIONS,
    (DANCE, "d1", "Dance", 1, "Step", None, 1.0, 4.0, None, None, None, None),
    (DANCE, "d2", "Dance", 1, "Step", None, 1.0, 4.0, None, None, None, None),
]
ABC_MD5 = "900150983cd24fb0d6963f7d28e17f72"
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

EXPECTED = {
    "archive_inventory": [
        ("s", "edw", "Users (1).zip", 3, ABC_MD5, "users_1", False),
        ("s", "edw", "users-1.zip", 0, EMPTY_MD5, "users_1", False),
        ("s", "edw", "_2024.zip", 3, ABC_MD5, "2024", True),
        ("s", "edw", "é.zip", 0, EMPTY_MD5, "", False),
    ],
    "assignment_score_summary": [
        (ART, 1, 3, 2, 2, 7.0, 7.0, 1, 1),
        (ART, 2, 1, 1, 1, 3.0, 3.0, 0, 0),
        (DANCE, 1, 1, 0, 1, 1.0, 1.0, 0, 0),
    ],
    "assignments_report": ART_SUBMISSIONS,
    "assignments_report_all_courses": ALL_SUBMISSIONS,
    "count_large_csv_records": [("a.csv", 6, 4, False), ("b.csv", 3, 1, True)],
    "course_gradebook": [(ART, 7, 1, 8.0, 20.0, 40.0)],
    "discussion_groups": [
        (ART, 6, 6, 1),
        (ART, 7, 7, 2),
        (ART, 8, 7, 2),
        (DANCE, 7, 7, 1),
    ],
    "export_csv_round_trip": TABLES["discussion_posts"],
    "learner_engagement": [
        (ART, 7, 2, 1, 2, DUE, 2),
        (ART, 8, 1, 1, 2, LATE, 7),
        (DANCE, 7, 0, 1, 1, MORNING, None),
        (DANCE, 8, 0, 0, 0, None, None),
    ],
    "missing_submissions": [(ART, 8, 2, None), (DANCE, 7, 1, None)],
    "org_unit_rollup": [(9, 3, 6, 6), (ART, 2, 6, 6), (DANCE, 1, 1, 1)],
    "posts_report": [
        *[
            (
                ART,
                "007",
                "Art",
                "Intro",
                'Hi, "all"',
                1,
                "01/08/2024 09:00:00",
                False,
                None,
                7,
            )
        ]
        * 4,
        *[(ART, "007", "Art", "Intro", None, 2, "01/08/2024 23:59:59", True, 1.5, 8)]
        * 2,
        *[(ART, "007", "Art", "Intro", " a\nb", 3, None, False, None, 6)] * 2,
    ],
    "reply_tree_roots": [
        (1, "rooted", 1, 0),
        (2, "rooted", 1, 1),
        (3, "rooted", 3, 0),
        (4, "orphaned", 4, 0),
        (5, "cycle", None, None),
    ],
    "report_join_audit": [
        ("assignments", ART, 5, 0, 0, 4, 9),
        ("assignments", DANCE, 1, 0, 0, 1, 2),
        ("assignments", None, 1, 1, 1, 0, 0),
        ("posts", ART, 5, 1, 0, 4, 8),
        ("posts", DANCE, 1, 1, 0, 0, 0),
        ("posts", 77, 1, 1, 1, 0, 0),
    ],
    "stream_assignments_report": ALL_SUBMISSIONS,
    "stream_daily_posts": [
        (ART, MONDAY, 2, 1, 2),
        (ART, NEXT_MONDAY, 1, 1, 0),
        (DANCE, MONDAY, 1, 1, 1),
    ],
    "stream_latest_submissions": [
        (ART, 1, 7, DUE, 8.0, True),
        (ART, 1, 8, LATE, None, None),
        (ART, 2, 7, None, 3.0, None),
    ],
    "topic_activity": [
        (ART, 1, 3, 1, 3, 1, MORNING, MIDNIGHT),
        (ART, 2, 0, 0, 0, 0, None, None),
    ],
    "weekly_course_activity": [
        (ART, MONDAY, 2, 2, 2, 2),
        (ART, NEXT_MONDAY, 1, 1, 1, -1),
        (DANCE, MONDAY, 0, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("site")
    write_tables(folder, TABLES)
    return str(folder)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_hand_computed_result(spark, site_dir, name):
    assert_rows_equal(get_builtin_queries()[name](spark, site_dir), EXPECTED[name])
