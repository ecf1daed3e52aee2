"""Extend suffixes with a common prefix (their *head*) to the exact windows that repeat.

A *location* is an anchor plus the run of windows that selected it, and its *fragment* is the bytes
those windows cover. Two windows can only be equal if they have the same offset from anchors with
the same head. All windows of a matched location are initially assumed to repeat; this module then
finds and excludes the *unique* ones, which occur only once.

Inside a repeated passage entire fragments are equal, which a single aggregation detects. A head has
differing fragments only at passage boundaries, and only those are compared window by window.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    byte_view,
    run_start_mask,
    singleton_mask,
    records,
    expand_counts,
)
from mirrorhouse.llm.blocks import (
    SHUFFLE_BLOCK_SCHEMA,
    shuffle_and_map,
    map_blocks,
    map_groups,
    map_partitions,
    build_shuffle_blocks,
)
from mirrorhouse.llm.corpus import KEY, KEY_SCHEMA, keyed_texts
from mirrorhouse.llm.spans import VOTE_DTYPE, covered_spans, partition_votes
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import stage, staged_result

# All windows that start in the half-open range [``start``, ``stop``) share this ``anchor``.
# The anchor is null if they are already known to repeat.
LOCATION_SCHEMA = f"{KEY_SCHEMA}, anchor int, start int, stop int"

_WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("start", "i4"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("single", "?"),
    ]
)
_RECORDS_PER_TASK = 1_000_000
_COMPRESSION_OPTIONS = {"compression": "zstd"}


class MatchConfig(NamedTuple):
    """Minimum match length and the prefix length used to sort suffixes (at least 8), in bytes."""

    match_bytes: int = 200
    head_bytes: int = 32

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a window to its anchor."""
        return self.match_bytes - self.head_bytes


def repeated_spans(
    docs: DataFrame, places: DataFrame, shape: MatchConfig, skew_threshold: int = 256
) -> DataFrame:
    """Return each document's ``spans`` covered by the windows in ``places`` that actually repeat.

    Fragments with the same head are compared in one task. If there are more than ``skew_threshold``,
    their windows are instead partitioned across the cluster by a 128-bit hash.
    """
    location = F.struct("anchor", "start", "stop")
    per_document = stage(
        places.groupBy(KEY).agg(F.collect_set(location).alias("places"))
    )
    fragments = _distinct_fragments(docs, per_document, shape).withColumn(
        "head", F.col("text").substr(F.col("lead") + 1, F.lit(shape.head_bytes))
    )
    heads = fragments.groupBy("head").agg(
        F.count("*").alias("size"), F.max("single").alias("open")
    )
    unresolved_heads = stage(heads.filter("open"))
    candidates = fragments.join(unresolved_heads, "head")

    window_counts = unresolved_heads.select(F.col("size") * shape.reach)
    record_counts = per_document.select(F.size("places")).union(window_counts)
    max_records = record_counts.toDF("records").agg(F.sum("records")).first()[0] or 0
    num_partitions = max(
        get_parallelism(docs.sparkSession), -(-max_records // _RECORDS_PER_TASK)
    )

    emit_positive = partial(
        map, partial(_emit_positive_votes, partitions=num_partitions)
    )
    positive_votes = map_partitions(
        per_document.select(*KEY, F.inline("places")),
        emit_positive,
        SHUFFLE_BLOCK_SCHEMA,
    )
    compare_fragments = partial(
        _compare_fragments, shape=shape, partitions=num_partitions
    )
    negative_votes = map_groups(
        candidates.filter(F.col("size") <= skew_threshold),
        ["head"],
        compare_fragments,
        SHUFFLE_BLOCK_SCHEMA,
    )
    partition_windows = partial(
        _partition_windows, shape=shape, partitions=num_partitions
    )
    skewed_windows = map_blocks(
        candidates.filter(F.col("size") > skew_threshold),
        partition_windows,
        SHUFFLE_BLOCK_SCHEMA,
    )
    count_windows = partial(_count_windows, partitions=num_partitions)
    skewed_negative_votes = shuffle_and_map(
        skewed_windows,
        num_partitions,
        _WINDOW_DTYPE,
        count_windows,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return covered_spans(
        positive_votes.union(negative_votes).union(skewed_negative_votes),
        num_partitions,
        shape.match_bytes,
    )


@staged_result
def _distinct_fragments(
    docs: DataFrame, per_document: DataFrame, shape: MatchConfig
) -> DataFrame:
    """Deduplicate fragments by ``text`` and ``lead``, the number of bytes before the anchor.

    ``single`` flags fragments that occur once. ``KEY`` and ``start`` are only valid for those.
    """
    texts = keyed_texts(docs).join(per_document, KEY).dropDuplicates(KEY)
    schema = f"{KEY_SCHEMA}, start int, lead int, text binary"
    # Stage the fragments so the full-corpus shuffle is released before the fragment shuffle starts.
    fragments = stage(
        map_blocks(texts, partial(_extract_fragments, shape=shape), schema),
        _COMPRESSION_OPTIONS,
    )
    location_aggs = (F.min(name).alias(name) for name in (*KEY, "start"))
    return fragments.groupBy("text", "lead").agg(
        (F.count("*") == 1).alias("single"), *location_aggs
    )


def _extract_fragments(block: pa.RecordBatch, shape: MatchConfig) -> pa.RecordBatch:
    data, offsets = byte_view(block["text"])
    doc_idx, _ = expand_counts(block["places"].value_lengths().to_numpy())
    locations = block["places"].flatten()
    is_unresolved = locations.field("anchor").is_valid().to_numpy(zero_copy_only=False)
    anchor, start, stop = (
        field.to_numpy() for field in locations.filter(is_unresolved).flatten()
    )
    doc_idx = doc_idx[is_unresolved]
    begins = offsets[doc_idx] + start
    ends = offsets[doc_idx] + stop + shape.match_bytes - 1
    content = data.tobytes()
    fragments = [
        content[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {name: block[name].take(doc_idx) for name in KEY}
        | {
            "start": start,
            "lead": anchor - start,
            "text": pa.array(fragments, pa.binary()),
        }
    )


def _emit_positive_votes(places: pa.RecordBatch, partitions: int) -> pa.RecordBatch:
    fields = {name: places[name].to_numpy() for name in (*KEY, "start", "stop")}
    return partition_votes(records(VOTE_DTYPE, **fields, weight=1), partitions)


def _compare_fragments(
    rows: pa.RecordBatch, shape: MatchConfig, partitions: int
) -> pa.RecordBatch:
    """Emit negative votes for unique windows, comparing fragments on both sides of the anchor."""
    data, offsets = byte_view(rows["text"])
    lead = rows["lead"].to_numpy()
    is_single = rows["single"].to_numpy(zero_copy_only=False)
    tail = np.diff(offsets) - lead
    padded = np.pad(data, shape.match_bytes)
    contexts = np.lib.stride_tricks.sliding_window_view(padded, 2 * shape.match_bytes)
    left_context, right_context = np.hsplit(contexts[offsets[:-1] + lead], 2)
    left_rank, left_lcp = _sort_contexts(left_context[:, ::-1])
    right_rank, right_lcp = _sort_contexts(right_context)

    is_unique = np.zeros((len(rows), shape.reach + 1), bool)
    for left_bytes in range(shape.reach + 1):
        right_bytes = shape.match_bytes - left_bytes
        valid_idx = np.flatnonzero((lead >= left_bytes) & (tail >= right_bytes))
        left_group = np.cumsum(left_lcp < left_bytes)[left_rank[valid_idx]]
        right_group = np.cumsum(right_lcp < right_bytes)[right_rank[valid_idx]]
        is_unique[valid_idx, shape.reach - left_bytes] = (
            singleton_mask(left_group * (len(rows) + 1) + right_group)
            & is_single[valid_idx]
        )
    row_idx, window_idx = np.nonzero(is_unique)
    starts = (
        rows["start"].to_numpy()[row_idx] + lead[row_idx] - shape.reach + window_idx
    )
    return _emit_negative_votes(
        *(rows[name].to_numpy()[row_idx] for name in KEY), starts, partitions
    )


def _sort_contexts(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array, indexed by rank."""
    contexts = np.ascontiguousarray(contexts)
    order = np.argsort(contexts.view(f"S{contexts.shape[1]}").ravel())
    mismatches = contexts[order] != contexts[np.roll(order, 1)]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), contexts.shape[1])
    return np.argsort(order), lcp


def _partition_windows(
    rows: pa.RecordBatch, shape: MatchConfig, partitions: int
) -> pa.RecordBatch:
    """Deduplicate and hash-partition a block's windows, clearing ``single`` on those that repeat."""
    data, offsets = byte_view(rows["text"])
    row_idx, window_idx = expand_counts(np.diff(offsets) - shape.match_bytes + 1)
    content = data.tobytes()
    begins = (offsets[row_idx] + window_idx).tolist()
    digests = b"".join(
        xxhash.xxh3_128_digest(content[begin : begin + shape.match_bytes])
        for begin in begins
    )
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    fields = {
        name: rows[name].to_numpy(zero_copy_only=False)[row_idx]
        for name in (*KEY, "single")
    }
    fields["single"] &= singleton_mask(high, low)
    windows = records(
        _WINDOW_DTYPE,
        high=high,
        low=low,
        start=rows["start"].to_numpy()[row_idx] + window_idx,
        **fields,
    )
    windows = windows.take(np.lexsort([high, low]))
    windows = windows[run_start_mask(windows["high"], windows["low"])]
    return build_shuffle_blocks(windows, windows["high"] % partitions)


def _count_windows(windows: np.ndarray, partitions: int) -> pa.RecordBatch:
    singletons = windows[
        singleton_mask(windows["high"], windows["low"]) & windows["single"]
    ]
    return _emit_negative_votes(
        singletons["doc"], singletons["variant"], singletons["start"], partitions
    )


def _emit_negative_votes(
    doc: np.ndarray, variant: np.ndarray, starts: np.ndarray, partitions: int
) -> pa.RecordBatch:
    """Cancel the positive votes for unique windows, emitting one vote per consecutive run."""
    is_run_start = run_start_mask(doc, variant, starts - np.arange(len(starts)))
    runs = {
        "start": starts[is_run_start],
        "stop": starts[np.roll(is_run_start, -1)] + 1,
    }
    votes = records(
        VOTE_DTYPE,
        doc=doc[is_run_start],
        variant=variant[is_run_start],
        **runs,
        weight=-1,
    )
    return partition_votes(votes, partitions)
