"""Exact deduplication against a persistent index of text digests.

The index stores the SHA-256 of every text seen so far, with the id of the document that introduced
it, in segments bucketed and sorted by digest. A new batch is shuffled into the same buckets and
sort-merge anti-joined with the segments, which need no shuffle. Unmatched digests are appended as
a new segment. Runs of ASCII whitespace are collapsed before texts are compared.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.corpus import (
    KEY,
    document_key,
    select_one_per_key,
    collapse_whitespace,
    text_or_empty,
)
from mirrorhouse.llm.store import (
    CommitLog,
    default_buckets,
    read_bucketed,
    unique_table_name,
    write_bucketed,
)
from mirrorhouse.workspace import new_scratch_path, stage

_ENTRY_SCHEMA = "digest binary, keep_id bigint"


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` with whitespace collapsed, treating null as empty."""
    return F.unhex(F.sha2(collapse_whitespace(text_or_empty()), 256)).alias("digest")


class DigestIndex:
    """A digest index stored under ``folder``. ``buckets`` applies only to the first write.

    Segments are compacted into one when their count exceeds ``max_segments``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        max_segments: int = 16,
    ):
        self.spark = spark
        self.max_segments = max_segments
        self._log = CommitLog(
            spark,
            folder,
            buckets=buckets or default_buckets(spark),
            segments=[],
            added={},
        )

    @property
    def buckets(self) -> int:
        """The number of buckets per segment."""
        return self._log.state()["buckets"]

    def entries(self) -> DataFrame:
        """Return every ``digest`` with its ``keep_id``."""
        paths = [self._log.path(name) for name in self._log.state()["segments"]]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return each ``digest`` not in the index, with its smallest ``doc_id`` as ``keep_id``."""
        state = self._log.state()
        unseen = digests.groupBy("digest").agg(
            F.min("doc_id").cast("bigint").alias("keep_id")
        )
        for name in state["segments"]:
            unseen = unseen.join(
                self._read(name, state).hint("merge"), "digest", "left_anti"
            )
        return unseen

    def with_keep_ids(self, digests: DataFrame) -> DataFrame:
        """Add the ``keep_id`` of each distinct ``digest``, or null. The index is not shuffled."""
        state = self._log.state()
        bucketed = digests.repartition(state["buckets"], "digest")
        result = bucketed.withColumn("keep_id", F.lit(None).cast("bigint"))
        for name in state["segments"]:
            segment = self._read(name, state).toDF("digest", name).hint("merge")
            joined = result.join(segment, "digest", "left")
            result = joined.withColumn("keep_id", F.coalesce("keep_id", name)).drop(
                name
            )
        return result

    def add(self, batch_id: str, digests: DataFrame) -> DataFrame:
        """Append the ``unseen`` entries and return them.

        Idempotent: replaying a ``batch_id`` changes nothing and returns the same entries.
        """
        state = self._log.state()
        if batch_id in state["added"]:
            return self._read(state["added"][batch_id], state)
        name = self._write(self.unseen(digests), state)
        appended = self._read(name, state)
        segments = [*state["segments"], name]
        if len(segments) > self.max_segments:
            compacted = (
                self.entries().union(appended).repartition(state["buckets"], "digest")
            )
            segments = [self._write(compacted, state)]
        added = state["added"] | {batch_id: name}
        self._log.commit(state, batch_id, segments=segments, added=added)
        return appended

    def _write(self, entries: DataFrame, state: dict) -> str:
        name = unique_table_name("segment")
        write_bucketed(entries, self._log.path(name), "digest", state["buckets"])
        return name

    def _read(self, name: str, state: dict) -> DataFrame:
        path = self._log.path(name)
        return read_bucketed(
            self.spark, path, _ENTRY_SCHEMA, "digest", state["buckets"]
        )


def find_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    batch_id: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Add ``docs`` to ``index`` (or a temporary index) and return each row's deduplication status.

    Returns ``doc_id``, ``digest``, the retained document's ``keep_id``, the ``group_size`` of equal
    texts within ``docs``, and ``kept``. Texts already in the index keep their original document;
    otherwise the smallest id is kept. Rerunning with the same rows gives the same result. A large
    load can be committed in several ``batches`` of ascending ids, and a later call with the same
    ``batch_id`` skips those already committed.

    Null texts are treated as empty, and long texts are hashed in full. Null ids rank last. Exactly
    one row is kept among duplicate rows or equal texts that share the smallest id. Empty input
    gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, new_scratch_path(spark))
    batch_id = batch_id or unique_table_name("load")
    row_id = F.monotonically_increasing_id().alias("row")
    digests = stage(docs.select(*document_key(), "doc_id", text_digest(), row_id))
    for label, predicate in _id_ranges(digests, batches).items():
        index.add(f"{batch_id} {label}", digests.filter(predicate))

    group_stats = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(*KEY, "row")).row.alias("first_row"),
    )
    # Stage the groups so AQE can split join partitions skewed by heavily duplicated texts.
    groups = stage(index.with_keep_ids(group_stats))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("row") == F.col("first_row")
    )
    return digests.join(groups, "digest").select(
        *KEY, "doc_id", "digest", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return select_one_per_key(
        docs, find_exact_duplicates(docs, **options).filter("kept")
    )


def _id_ranges(digests: DataFrame, num_ranges: int) -> dict[str, Column]:
    """Return labeled predicates that split all rows into ascending id ranges of similar size."""
    boundaries = []
    if num_ranges > 1:
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        boundaries = sorted(
            set(digests.agg(F.percentile_approx("doc", quantiles)).first()[0] or [])
        )
    ranges = {}
    for low, high in pairwise([None, *boundaries, None]):
        above_low = F.lit(True) if low is None else F.col("doc") > low
        ranges[f"({low}, {high}]"] = (
            above_low if high is None else above_low & (F.col("doc") <= high)
        )
    return ranges
