"""Tests for the storage layout of persisted indexes."""

import pytest

from mirrorhouse.llm.digest_index import DigestIndex
from mirrorhouse.llm.store import read_bucketed
from mirrorhouse.llm.suffix_arrays import SuffixArrayFamily
from mirrorhouse.session import temporary_settings


@pytest.mark.parametrize("index_type", [DigestIndex, SuffixArrayFamily])
def test_default_bucket_count_stays_within_spark_limit(spark, tmp_path, index_type):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1000000"}):
        num_buckets = index_type(spark, str(tmp_path)).buckets
    assert read_bucketed(
        spark, str(tmp_path), "key binary", "key", num_buckets
    ).isEmpty()
