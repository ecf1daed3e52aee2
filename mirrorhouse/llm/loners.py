"""Linear-time detection of isolated texts, which can't be similar to any other text in a set.

Common boilerplate puts many documents into the same MinHash buckets even when the rest of their
content differs. A text's similarity to any other is bounded by the fraction of its shingles that
occur elsewhere, so texts with enough unique shingles can skip pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mirrorhouse.llm.arrays import mix64, singleton_mask, records, expand_counts
from mirrorhouse.llm.blocks import (
    SHUFFLE_BLOCK_SCHEMA,
    shuffle_and_map,
    map_blocks,
    build_shuffle_blocks,
)
from mirrorhouse.llm.minhash import MinHashSearch
from mirrorhouse.llm.words import Words
from mirrorhouse.session import get_parallelism

# ``size`` is the text's shingle count, or 0 if this shingle is already known to be a duplicate.
_SHINGLE_DTYPE = np.dtype([("hash", "u8"), ("node", "i8"), ("size", "i4")])
_SHINGLES_PER_TASK = 1_000_000


def find_isolated_texts(
    texts: DataFrame, total_words: int, search: MinHashSearch
) -> DataFrame:
    """Return the ``node`` of each ``text`` that shares too few shingles with all others combined."""
    tasks = max(
        get_parallelism(texts.sparkSession), -(-total_words // _SHINGLES_PER_TASK)
    )
    shingle_blocks = map_blocks(
        texts,
        partial(_partition_shingles, search=search, tasks=tasks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    unshared = shuffle_and_map(
        shingle_blocks,
        tasks,
        _SHINGLE_DTYPE,
        partial(_partition_unshared_shingles, tasks=tasks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    select_isolated = partial(_select_isolated_nodes, threshold=search.threshold)
    return shuffle_and_map(
        unshared, tasks, _SHINGLE_DTYPE, select_isolated, "node bigint"
    )


def _partition_shingles(
    block: pa.RecordBatch, search: MinHashSearch, tasks: int
) -> pa.RecordBatch:
    """Hash-partition a block's shingles, deduplicating first so common ones don't cause skew."""
    hashes, offsets = search.shingles(Words(block["text"]))
    hashes, first_idx, counts = np.unique(hashes, return_index=True, return_counts=True)
    text_idx = expand_counts(np.diff(offsets))[0][first_idx]
    node = block["node"].to_numpy()[text_idx]
    size = np.diff(offsets)[text_idx] * (counts == 1)
    return build_shuffle_blocks(
        records(_SHINGLE_DTYPE, hash=hashes, node=node, size=size), hashes % tasks
    )


def _partition_unshared_shingles(shingles: np.ndarray, tasks: int) -> pa.RecordBatch:
    unshared = shingles[singleton_mask(shingles["hash"]) & (shingles["size"] > 0)]
    return build_shuffle_blocks(
        unshared, mix64(unshared["node"].astype(np.uint64)) % tasks
    )


def _select_isolated_nodes(unshared: np.ndarray, threshold: float) -> pa.RecordBatch:
    nodes, first_idx, unshared_counts = np.unique(
        unshared["node"], return_index=True, return_counts=True
    )
    total_counts = unshared["size"][first_idx]
    return pa.record_batch(
        {"node": nodes[(total_counts - unshared_counts) / total_counts < threshold]}
    )
