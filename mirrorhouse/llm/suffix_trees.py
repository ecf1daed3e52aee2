"""Deduplicate repeated passages using a prefix-partitioned suffix tree.

Every word-level suffix of every document is a leaf in a generalized suffix tree over the corpus. A
passage is repeated if its path ends at or above an internal node, and the leaves below that node
are its occurrences. The tree is too large for one machine, so it is built as independent subtrees
(Mansour et al., "ERA", 2011):

1. Count suffixes per prefix and extend oversized prefixes until each subtree fits in memory. Then
   pack adjacent prefixes into groups of roughly that size.
2. Build each group's subtrees in one task and visit the nodes that are at least one window deep.
   Every leaf below such a node, except the earliest, marks the start of a duplicate.
3. Merge duplicates at consecutive start positions into maximal spans to recover longer passages.

To keep leaves small and fixed-size, paths are truncated to the window length and each word is
hashed to one of eight symbols. Different words can map to the same symbol, so leaves under the
same node must also match on a 64-bit fingerprint of their actual words.

Each input block is deduplicated locally before the shuffle, which limits skew: a passage found in
a third of all documents reaches its subtree once per block rather than once per document. Subtrees
consume their leaves in chunks and carry over only the earliest occurrence of each passage.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import run_start_mask, mix64, records
from mirrorhouse.llm.blocks import (
    BLOCK_BYTES,
    SHUFFLE_BLOCK_SCHEMA,
    Batches,
    shuffle_and_map_chunks,
    distinct_rows,
    map_blocks,
    build_shuffle_blocks,
    text_blocks,
)
from mirrorhouse.llm.corpus import KEY, keyed_texts, unnest_row, nest_row
from mirrorhouse.llm.spans import (
    SPANS_TYPE,
    VOTE_DTYPE,
    covered_spans,
    partition_votes,
    total_span_length,
    remove_spans,
)
from mirrorhouse.llm.words import Words
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import stage, staged_result

SYMBOL_BITS = 3
MAX_DEPTH = 21
_PATH_BITS = SYMBOL_BITS * MAX_DEPTH

# ``path`` packs a suffix's leading symbols into 63 bits, most significant first.
LEAF_DTYPE = np.dtype(
    [
        ("path", "i8"),
        ("fingerprint", "u8"),
        ("start", "i4"),
        ("doc", "i8"),
        ("variant", "i8"),
    ]
)
# Sentinel path for a leaf already identified as a duplicate within its own block.
_RESOLVED = -1

_FIRST_PREFIX, _PREFIX_STEP = 4, 2
_PLANNED_GROUPS = 1 << 16


def remove_repeated_passages(docs: DataFrame, window: int = 20, **options) -> DataFrame:
    """Remove all words covered by a sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if, in the input, it is in a document with a smaller id or starts at a
    lower position in the same document. Returns all rows and columns, with the cleaned ``text``,
    the original word count ``n_words``, ``n_removed``, and the removed ``spans`` as word indices.
    Existing columns with these names are overwritten. Whitespace following a removed word is also
    removed; all other whitespace is preserved.

    Null texts stay null and, like empty texts, have zero words. Long texts are not truncated. Null
    ids sort last, and different texts sharing an id are ordered deterministically. Duplicate rows
    are treated as one document and get the same result. Empty input produces empty output.
    """

    @F.arrow_udf("text binary, n_words bigint")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null(b""), "spans": spans})
        return pa.concat_arrays(
            map(_remove_word_spans, text_blocks([batch], BLOCK_BYTES))
        )

    spans, text = F.col("spans"), F.col("row.text")
    joined = nest_row(docs).join(
        find_repeated_passages(docs, window, **options), KEY, "left"
    )
    with_spans = joined.withColumn(
        "spans", F.coalesce(spans, F.array().cast(SPANS_TYPE))
    )
    output_columns = {
        "text": F.coalesce(F.col("cut.text").cast("string"), text),
        "n_words": F.col("cut.n_words"),
        "n_removed": total_span_length(spans),
        "spans": spans,
    }
    cleaned = with_spans.withColumn(
        "cut", remove_spans_udf(text.cast("binary"), spans)
    ).withColumns(output_columns)
    return unnest_row(cleaned, list(output_columns))


@staged_result
def find_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    group_leaves: int = 1_000_000,
    waves: int = 3,
    planned_groups: int = _PLANNED_GROUPS,
) -> DataFrame:
    """Return the ``KEY`` and duplicate word ``spans`` of each document that repeats a passage.

    Each task builds subtrees for about ``group_leaves`` suffixes at a time, using roughly 100 bytes
    per suffix. Groups are processed in ``waves`` passes; each pass rescans the texts but shuffles
    only its own leaves. The partition plan sent to tasks has at most ``2 * planned_groups`` groups,
    regardless of corpus size. Oversized groups are hash-partitioned by path, so leaves with the
    same path stay together. These tuning parameters do not affect the result.
    """
    texts = keyed_texts(docs)
    prefixes, counts = count_prefixes(texts, window, group_leaves, planned_groups)
    total_leaves = int(counts.sum())
    leaves_per_task = -(-total_leaves // get_parallelism(docs.sparkSession))
    capacity = max(
        min(group_leaves, leaves_per_task), total_leaves // planned_groups + 1
    )
    bounds = group_prefixes(prefixes, counts, capacity)
    num_groups = len(bounds) - 1
    parts = -(-capacity // group_leaves)

    def run_wave(group_ids: np.ndarray) -> DataFrame:
        wave_bounds = bounds[group_ids[0] : group_ids[-1] + 2].copy()
        partition_leaves = partial(
            _partition_leaves, window=window, bounds=wave_bounds, parts=parts
        )
        find_repeats = partial(
            _find_group_repeats, window=window, partitions=num_groups * parts
        )
        leaves = map_blocks(texts, partition_leaves, SHUFFLE_BLOCK_SCHEMA)
        num_partitions = len(group_ids) * parts
        votes = shuffle_and_map_chunks(
            leaves,
            num_partitions,
            LEAF_DTYPE,
            find_repeats,
            SHUFFLE_BLOCK_SCHEMA,
            2 * group_leaves,
        )
        return stage(votes)

    wave_votes = map(
        run_wave, np.array_split(np.arange(num_groups), min(waves, num_groups))
    )
    return covered_spans(
        reduce(DataFrame.union, wave_votes), num_groups * parts, window
    )


def count_prefixes(
    texts: DataFrame, window: int, capacity: int, planned_groups: int = _PLANNED_GROUPS
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted prefixes covering all leaves, and the leaf count of each prefix.

    A prefix is extended, up to the full path length, while its leaf count exceeds both ``capacity``
    and ``1 / planned_groups`` of the total. The initial length has 4096 prefixes, and each later
    length adds fewer than ``64 * planned_groups``.
    """
    depth = min(window, MAX_DEPTH)
    finalized = []
    pending = np.zeros(1, np.int64)
    length = _FIRST_PREFIX
    parent_length = 0
    while len(pending):
        length = min(length, depth)
        count_block = partial(
            _count_block_prefixes,
            window=window,
            length=length,
            parents=pending,
            parent_length=parent_length,
        )
        block_counts = map_blocks(
            texts.select("text"), count_block, "prefix bigint, leaves bigint"
        )
        totals = block_counts.groupBy("prefix").agg(F.sum("leaves")).toArrow()
        prefix_counts = np.array([column.to_numpy() for column in totals.columns])
        capacity = max(capacity, prefix_counts[1].sum() // planned_groups)
        is_oversized = (prefix_counts[1] > capacity) & (length < depth)
        finalized.append(prefix_counts[:, ~is_oversized])
        pending, length, parent_length = (
            prefix_counts[0, is_oversized],
            length + _PREFIX_STEP,
            length,
        )
    prefixes, counts = np.concatenate(finalized, axis=1)
    order = np.argsort(prefixes)
    return prefixes[order], counts[order]


def group_prefixes(
    prefixes: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack adjacent prefixes into groups of up to ``capacity`` leaves.

    Returns range bounds such that paths in group ``g`` have ``bounds[g] < path <= bounds[g + 1]``.
    """
    cumulative_counts = np.cumsum(counts)
    bounds = [-1]
    end = 0
    while True:
        limit = capacity + (cumulative_counts[end - 1] if end else 0)
        end = max(np.searchsorted(cumulative_counts, limit, "right"), end + 1)
        if end >= len(prefixes):
            return np.array([*bounds, (1 << _PATH_BITS) - 1])
        bounds.append(prefixes[end] - 1)


class Subtrees:
    """Compact suffix trees stored as sorted leaves and a longest common prefix (LCP) array.

    ``branch_depths[i]`` is the LCP length of leaves ``i`` and ``i + 1``. A node of depth ``d``
    therefore corresponds to a maximal run of leaves whose adjacent LCP lengths are at least ``d``.
    """

    def __init__(self, leaves: np.ndarray, depth: int):
        self.leaves = leaves.take(np.argsort(leaves["path"]))
        paths = self.leaves["path"]
        symbol_thresholds = 1 << SYMBOL_BITS * np.arange(MAX_DEPTH)
        symbols_after_lcp = np.searchsorted(
            symbol_thresholds, paths[1:] ^ paths[:-1], "right"
        )
        self.branch_depths = np.minimum(MAX_DEPTH - symbols_after_lcp, depth)
        self.depth = depth

    def below_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf indices and node ids for the topmost internal nodes at ``depth`` or below."""
        matches_previous = np.zeros(len(self.leaves), bool)
        matches_previous[1:] = self.branch_depths >= depth
        leaf_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        return leaf_indices, np.cumsum(~matches_previous[leaf_indices])

    def repeats(self) -> np.ndarray:
        """Return the indices of leaves that duplicate an earlier passage."""
        leaf_indices, node_ids = self.below_nodes(self.depth)
        candidates = self.leaves.take(leaf_indices)
        order = np.lexsort(
            [
                *(candidates[f] for f in ("start", "variant", "doc", "fingerprint")),
                node_ids,
            ]
        )
        candidates = candidates.take(order)
        is_first = run_start_mask(node_ids[order], candidates["fingerprint"])
        ranks = np.cumsum(
            is_first
            | run_start_mask(
                candidates["doc"], candidates["variant"], candidates["start"]
            )
        )
        return leaf_indices[order[ranks > np.maximum.accumulate(ranks * is_first)]]


def find_repeated_leaves(
    portions: Iterator[np.ndarray], depth: int
) -> Iterator[np.ndarray]:
    """Build subtrees incrementally, yielding the duplicates found after each chunk of leaves.

    Duplicates are pruned between chunks, so memory scales with the number of distinct passages.
    """
    first_occurrences = np.empty(0, LEAF_DTYPE)
    for leaves in portions:
        is_resolved = leaves["path"] == _RESOLVED
        trees = Subtrees(
            np.concatenate([first_occurrences, leaves.compress(~is_resolved)]), depth
        )
        repeats = trees.repeats()
        yield np.concatenate([leaves.compress(is_resolved), trees.leaves.take(repeats)])
        first_occurrences = trees.leaves.take(
            np.delete(np.arange(len(trees.leaves)), repeats)
        )


def _suffix_paths(words: Words, window: int) -> np.ndarray:
    """Return the packed suffix path at each word, valid only if its text has a full window left."""
    paths = (words.hashes >> (64 - SYMBOL_BITS)).view(np.int64) << (
        _PATH_BITS - SYMBOL_BITS
    )
    num_symbols = 1
    while num_symbols < MAX_DEPTH:
        paths[:-num_symbols] |= paths[num_symbols:] >> (SYMBOL_BITS * num_symbols)
        num_symbols *= 2
    return _prefix(paths, min(window, MAX_DEPTH))


def _prefix(paths: np.ndarray, length: int) -> np.ndarray:
    return paths & -(1 << _PATH_BITS - SYMBOL_BITS * length)


def _count_block_prefixes(
    block: pa.RecordBatch,
    window: int,
    length: int,
    parents: np.ndarray,
    parent_length: int,
) -> pa.RecordBatch:
    words = Words(block["text"])
    text_indices, starts = words.windows(window)
    paths = np.sort(_suffix_paths(words, window)[words.first[text_indices] + starts])
    prefixes = _prefix(paths[run_start_mask(paths)], length)
    run_starts = np.flatnonzero(run_start_mask(prefixes))
    prefixes, counts = prefixes[run_starts], np.diff(run_starts, append=len(prefixes))
    matches_parent = np.isin(_prefix(prefixes, parent_length), parents, kind="sort")
    return pa.record_batch(
        {"prefix": prefixes[matches_parent], "leaves": counts[matches_parent]}
    )


def _partition_leaves(
    block: pa.RecordBatch, window: int, bounds: np.ndarray, parts: int
) -> pa.RecordBatch:
    block = distinct_rows(block, KEY)
    words = Words(block["text"])
    text_indices, starts = words.windows(window)
    word_indices = words.first[text_indices] + starts
    paths = _suffix_paths(words, window)[word_indices]
    selected = np.flatnonzero((paths > bounds[0]) & (paths <= bounds[-1]))
    block_leaves = records(
        LEAF_DTYPE,
        path=paths[selected],
        fingerprint=words.window_hashes(window)[word_indices[selected]],
        start=starts[selected],
        **{name: block[name].to_numpy()[text_indices[selected]] for name in KEY},
    )
    local_trees = Subtrees(block_leaves, min(window, MAX_DEPTH))
    leaves = local_trees.leaves
    resolved = local_trees.repeats()
    buckets = (mix64(leaves["path"].astype(np.uint64)) % parts).view(np.int64)
    partition_ids = (np.searchsorted(bounds, leaves["path"]) - 1) * parts + buckets
    # Resolved duplicates need no further matching, so distribute them by position instead of path.
    position_keys = (leaves["doc"] + leaves["variant"] + leaves["start"] // 256)[
        resolved
    ]
    partition_ids[resolved] = mix64(position_keys.view(np.uint64)) % (
        (len(bounds) - 1) * parts
    )
    leaves["path"][resolved], leaves["fingerprint"][resolved] = _RESOLVED, 0
    return build_shuffle_blocks(leaves, partition_ids)


def _find_group_repeats(
    portions: Iterator[np.ndarray], window: int, partitions: int
) -> Batches:
    for repeats in find_repeated_leaves(portions, min(window, MAX_DEPTH)):
        positions = {name: repeats[name] for name in (*KEY, "start")}
        yield partition_votes(
            records(VOTE_DTYPE, **positions, stop=repeats["start"] + 1, weight=1),
            partitions,
        )


def _remove_word_spans(block: pa.RecordBatch) -> pa.StructArray:
    """Return each text with its spans removed (null if it has none) and its original word count."""
    words = Words(block["text"])
    cleaned_texts = [None] * len(block)
    for row in np.flatnonzero(block["spans"].value_lengths().to_numpy()):
        text, spans = block["text"][row].as_py(), block["spans"][row].values
        word_starts = words.starts[
            words.first[row] : words.first[row] + words.counts[row]
        ]
        byte_offsets = np.append(word_starts - words.text_offsets[row], len(text))
        starts, ends = (
            byte_offsets[boundary.to_numpy()].tolist() for boundary in spans.flatten()
        )
        cleaned_texts[row] = remove_spans(text, starts, ends)
    columns = [pa.array(cleaned_texts, pa.binary()), words.counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
