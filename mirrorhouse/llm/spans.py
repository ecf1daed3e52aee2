"""Merge repeated windows from all partitions into per-document spans."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import run_start_mask, list_array, mix64
from mirrorhouse.llm.blocks import shuffle_and_map, build_shuffle_blocks
from mirrorhouse.llm.corpus import KEY_SCHEMA

SPANS_TYPE = "array<struct<start: int, end: int>>"

# A vote adds ``weight`` to every window that starts in ``[start, stop)``. A window is repeated if
# its total weight is positive.
VOTE_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
        ("weight", "i4"),
    ]
)


def partition_votes(votes: np.ndarray, partitions: int) -> pa.RecordBatch:
    """Hash-partition votes by document key into shuffle blocks."""
    return build_shuffle_blocks(
        votes, mix64((votes["doc"] ^ votes["variant"]).view(np.uint64)) % partitions
    )


def covered_spans(blocks_df: DataFrame, partitions: int, width: int) -> DataFrame:
    """Return the merged ``spans`` for each document with repeated windows of length ``width``."""
    merge_fn = partial(_merge_windows, width=width)
    return shuffle_and_map(
        blocks_df, partitions, VOTE_DTYPE, merge_fn, f"{KEY_SCHEMA}, spans {SPANS_TYPE}"
    )


def _merge_windows(votes: np.ndarray, width: int) -> pa.RecordBatch:
    votes = votes.take(np.lexsort([votes["variant"], votes["doc"]]))
    is_doc_start = run_start_mask(votes["doc"], votes["variant"])

    # Offset each document into its own range so that one sweep-line pass handles all of them.
    doc_offsets = (np.cumsum(is_doc_start) - 1) << 32
    points = np.concatenate([doc_offsets + votes["start"], doc_offsets + votes["stop"]])
    order = np.argsort(points)
    points = points[order]
    running_weight = np.cumsum(
        np.concatenate([votes["weight"], -votes["weight"]])[order]
    )
    repeated_indices = np.flatnonzero(
        (running_weight[:-1] > 0) & (points[1:] > points[:-1])
    )
    starts = points[repeated_indices]
    ends = points[repeated_indices + 1] + width - 1

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    first_span_indices = np.flatnonzero(run_start_mask(starts >> 32))
    doc_records = votes[is_doc_start][starts[first_span_indices] >> 32]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc": doc_records["doc"].copy(),
            "variant": doc_records["variant"].copy(),
            "spans": list_array(spans, np.append(first_span_indices, len(starts))),
        }
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of words or bytes covered by an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )


def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Return ``text`` with the given byte spans removed. The spans must be sorted."""
    return b"".join(
        text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
    )
