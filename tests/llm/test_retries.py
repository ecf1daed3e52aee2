"""Tests that operators return the same rows when tasks fail and are retried."""

import pytest

from mirrorhouse.llm.jaccard import similar_documents
from mirrorhouse.llm.suffix_arrays import find_repeated_bytes
from mirrorhouse.llm.suffix_trees import find_repeated_passages
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.faults import first_attempts_lost


@pytest.mark.parametrize(
    "operator, options",
    [
        (find_repeated_passages, {"waves": 2}),
        (find_repeated_bytes, {"batches": 2}),
        (similar_documents, {}),
    ],
)
def test_task_retries_do_not_change_results(spark, operator, options):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n % 8, 200)} {generate_text(100 + n, 5)}")
            for n in range(40)
        ],
    )
    expected = operator(docs_df, **options).collect()
    with first_attempts_lost(spark):
        assert_rows_equal(operator(docs_df, **options), expected)
    assert len(expected) >= 32
