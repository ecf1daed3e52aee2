"""Exact substring deduplication using incrementally built suffix arrays.

Each batch of documents gets its own suffix array, which is merge-joined against the stored *levels*
and then added as a new level. Two levels in the same size tier are compacted into the next, so both
the number of levels and the rewrites per entry are logarithmic (Bentley and Saxe, "Decomposable
Searching Problems", 1980).

A full suffix array is many times larger than its text, so these are sparse. For each window of
``match_bytes``, only the suffix at its *anchor* is indexed. The anchor is a position determined
solely by the window's content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical
windows have the same anchor and adjacent windows usually share one. Entries are sorted by their
*head*, a fixed-length prefix of the suffix, and every long match appears as adjacent entries with
the same head. ``long_matches`` extends these candidate matches.

Each level is a table bucketed and sorted by head, so scans and merges are sort-merge joins that
read the levels without a shuffle.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    byte_view,
    run_start_mask,
    sliding_uint64,
    hash_slices,
    occurrence_numbers,
    singleton_mask,
    records,
)
from mirrorhouse.llm.blocks import distinct_rows, map_blocks
from mirrorhouse.llm.corpus import KEY, document_key, keyed_texts, unnest_row, nest_row
from mirrorhouse.llm.long_matches import LOCATION_SCHEMA, MatchConfig, repeated_spans
from mirrorhouse.llm.spans import SPANS_TYPE, total_span_length, remove_spans
from mirrorhouse.llm.store import (
    CommitLog,
    default_buckets,
    bucketed_join_settings,
    read_bucketed,
    unique_table_name,
    write_bucketed,
)
from mirrorhouse.workspace import new_scratch_path, staged_result

_LOCATION_DTYPE = np.dtype(
    [(name, "i8") for name in ("owner", "anchor", "start", "stop")]
)
_LOCATION_TYPE = f"struct<{LOCATION_SCHEMA}>"
# ``leads`` flags the one entry per head used in joins; ``matched`` flags entries that share a head.
_LEVEL_SCHEMA = f"head binary, place {_LOCATION_TYPE}, leads boolean, matched boolean"
_BLOCK_BYTES = 8 << 20
_WINDOWS_PER_BATCH = 1 << 15


class SuffixArrayFamily:
    """An incremental index of suffix array levels and their matches, stored under ``folder``.

    ``shape`` and ``buckets`` apply only to a new index; an existing one uses its stored values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shape: MatchConfig = MatchConfig(),
        buckets: int | None = None,
    ):
        self.spark = spark
        buckets = buckets or default_buckets(spark)
        self._log = CommitLog(
            spark, folder, shape=shape, buckets=buckets, levels=[], matches=[]
        )
        state = self._log.state()
        self.shape = MatchConfig(*state["shape"])
        self.buckets = state["buckets"]
        self._written_here: set[str] = set()

    def level_sizes(self) -> list[int]:
        """Return the number of suffixes each level represents, oldest and largest first."""
        return [size for _, size in self._log.state()["levels"]]

    def add(self, batch_id: str, docs: DataFrame) -> bool:
        """Index ``docs`` and record matches, or return False if ``batch_id`` was already added."""
        state = self._log.state()
        if batch_id in state["batches"]:
            return False
        levels = list(state["levels"])
        new_level = self._build(docs)
        matches_table = unique_table_name("matches")
        with bucketed_join_settings(self.spark, self.buckets):
            self.scan(new_level).write.parquet(self._log.path(matches_table))

        size = self._read(new_level).count()
        while levels and levels[-1][1].bit_length() <= size.bit_length():
            old_level, old_size = levels.pop()
            new_level = self._merge(old_level, new_level)
            size = old_size + size
            self._discard_all_but([new_level, *dict(state["levels"])])
        levels.append((new_level, size))
        self._log.commit(
            state, batch_id, levels=levels, matches=[*state["matches"], matches_table]
        )
        self._discard_all_but(list(dict(levels)))
        return True

    def scan(self, new_level: str) -> DataFrame:
        """Return locations sharing a head within ``new_level`` or between it and a stored level."""
        match_dfs = [self._read(new_level).filter("matched").select("place")]
        for level, _ in self._log.state()["levels"]:
            joined_df = (
                self._heads(level, "old")
                .hint("merge")
                .join(self._heads(new_level, "new"), "head")
            )
            match_dfs.append(joined_df.select(F.explode(F.array("old", "new"))))
        return reduce(DataFrame.union, match_dfs).dropna().select("place.*")

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return ``KEY`` and repeated byte ``spans``. ``docs`` must hold all indexed documents."""
        paths = [self._log.path(name) for name in self._log.state()["matches"]]
        locations_df = self.spark.read.schema(LOCATION_SCHEMA).parquet(*paths)
        return repeated_spans(docs, locations_df, self.shape)

    def _build(self, docs: DataFrame) -> str:
        sample_fn = partial(_sample_suffixes, shape=self.shape)
        schema = f"head binary, place {_LOCATION_TYPE}"
        entries_df = map_blocks(keyed_texts(docs), sample_fn, schema, _BLOCK_BYTES)
        # Entries already matched within their block can go in any bucket, so hash their location.
        matched_in_block = F.isnull("head")
        synthetic_head = F.xxhash64("place").cast("string").cast("binary")
        keyed_df = entries_df.withColumns(
            {"settled": matched_in_block, "head": F.coalesce("head", synthetic_head)}
        )
        head_window = Window.partitionBy("head").orderBy("head")
        is_matched = F.col("settled") | (F.count("*").over(head_window) > 1)
        is_representative = (F.row_number().over(head_window) == 1) & ~F.col("settled")
        return self._write(
            keyed_df.select("head", "place", is_representative, is_matched)
        )

    def _merge(self, old_level: str, new_level: str) -> str:
        old_df = self._heads(old_level, "old").withColumn("in_old", F.lit(True))
        new_df = self._heads(new_level, "new").withColumn("in_new", F.lit(True))
        joined_df = old_df.hint("merge").join(new_df, "head", "full")
        is_unmatched = F.isnull("in_old") | F.isnull("in_new")
        location = F.when(is_unmatched, F.coalesce("old", "new"))
        return self._write(
            joined_df.select("head", location, F.lit(True), ~is_unmatched)
        )

    def _heads(self, name: str, location_col: str) -> DataFrame:
        """Return a level's distinct heads, with a null location if already recorded as a match."""
        unmatched_location = F.when(~F.col("matched"), F.col("place")).alias(
            location_col
        )
        return self._read(name).filter("leads").select("head", unmatched_location)

    def _write(self, entries_df: DataFrame) -> str:
        name = unique_table_name("level")
        level_df = entries_df.toDF("head", "place", "leads", "matched")
        write_bucketed(level_df, self._log.path(name), "head", self.buckets)
        self._written_here.add(name)
        return name

    def _read(self, name: str) -> DataFrame:
        return read_bucketed(
            self.spark, self._log.path(name), _LEVEL_SCHEMA, "head", self.buckets
        )

    def _discard_all_but(self, retained_levels: list[str]) -> None:
        for name in self._written_here.difference(retained_levels):
            storage.remove_folder(self._log.path(name))
            self._written_here.remove(name)


def remove_repeated_bytes(docs: DataFrame, **options) -> DataFrame:
    """Remove long byte substrings that occur at more than one position in the corpus.

    Matches are computed on the original input, and all occurrences are removed, including the
    first. Returns all rows and columns plus ``n_bytes``, ``n_removed``, the removed ``spans`` and
    ``kept_bytes``, overwriting columns of the same name. ``kept_bytes`` is binary because a span
    may end inside a multibyte character.

    Null text is treated as empty, and long texts are not truncated. Null and duplicate ids are
    supported as long as the texts differ. Duplicate rows count as one document, do not match each
    other, and get the same result. Empty input produces empty output. See ``find_repeated_bytes``
    for the options.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = [None] * len(texts)
        for row in np.flatnonzero(spans.value_lengths().to_numpy()):
            starts, ends = (field.to_pylist() for field in spans[row].values.flatten())
            cleaned_texts[row] = remove_spans(texts[row].as_py(), starts, ends)
        return pa.array(cleaned_texts, pa.binary())

    spans = F.col("spans")
    content = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    joined_df = nest_row(docs).join(find_repeated_bytes(docs, **options), KEY, "left")
    filled_df = joined_df.withColumn(
        "spans", F.coalesce(spans, F.array().cast(SPANS_TYPE))
    )
    output_cols = {
        "n_bytes": F.length(content).cast("bigint"),
        "n_removed": total_span_length(spans),
        "spans": spans,
        "kept_bytes": F.coalesce(
            remove_spans_udf(F.when(F.size(spans) > 0, content), spans), content
        ),
    }
    return unnest_row(filled_df.withColumns(output_cols), list(output_cols))


@staged_result
def find_repeated_bytes(
    docs: DataFrame, shape: MatchConfig = MatchConfig(), batches: int = 4
) -> DataFrame:
    """Find the repeated ``spans`` in ``docs`` by building a temporary index in ``batches``.

    Only one batch's suffixes are shuffled at a time; the batch count does not affect the result.
    """
    index = SuffixArrayFamily(
        docs.sparkSession, new_scratch_path(docs.sparkSession), shape
    )
    row_batch_id = F.pmod(F.xxhash64(*document_key()), F.lit(batches))
    for batch_id in range(batches):
        index.add(str(batch_id), docs.filter(row_batch_id == batch_id))
    return index.repeated_spans(docs)


def find_anchors(data: np.ndarray, shape: MatchConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions in ``data`` and the start of the first window that uses each.

    A window's anchor is the leftmost minimum-hash position among those where a full head fits.
    """
    chunk_results = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(data) - shape.match_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + shape.match_bytes - 1]
        hashes = (
            sliding_uint64(chunk)[: len(chunk) - shape.head_bytes + 1] * GOLDEN_RATIO_64
        )
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= shape.reach:
            step = min(width, shape.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        starts = np.flatnonzero(run_start_mask(minima))
        chunk_results.append(
            offset + np.array([minima[starts].astype(np.uint32), starts])
        )
    anchors, starts = np.concatenate(chunk_results, axis=1)
    is_new_anchor = run_start_mask(anchors)
    return anchors[is_new_anchor], starts[is_new_anchor]


def _sample_suffixes(block: pa.RecordBatch, shape: MatchConfig) -> pa.RecordBatch:
    """Build the sparse suffix array entries for a block.

    Entries that share a head get a null head, and one placeholder entry with a null location holds
    it instead. Each head therefore occurs once per block, however many documents share a passage.
    """
    block = distinct_rows(block, KEY)
    data, offsets = byte_view(block["text"])
    anchors, starts = find_anchors(data, shape)
    doc_indices = np.searchsorted(offsets, anchors, "right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:],
        offsets[doc_indices + 1] - shape.match_bytes + 1,
    )
    starts = np.maximum(starts, offsets[doc_indices])
    locations = records(
        _LOCATION_DTYPE, owner=doc_indices, anchor=anchors, start=starts, stop=stops
    )[starts < stops]
    locations, known_repeats = _split_known_repeats(data, locations, shape)

    head_data = sliding_window_view(
        np.pad(data, (0, shape.head_bytes)), shape.head_bytes
    )
    head_offsets = np.arange(len(locations) + 1) * shape.head_bytes
    encoded_heads = binary_array(
        head_data[locations["anchor"]].ravel(), head_offsets
    ).dictionary_encode()
    codes = encoded_heads.indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    unshared_heads = encoded_heads.dictionary.take(
        pa.array(codes, mask=is_shared[codes])
    )
    shared_heads = encoded_heads.dictionary.filter(is_shared)

    def to_structs(rows: np.ndarray, include_anchor: bool) -> pa.StructArray:
        fields = {name: block[name].take(rows["owner"]) for name in KEY}
        for name in ("anchor", "start", "stop"):
            fields[name] = (rows[name] - offsets[rows["owner"]]).astype(np.int32)
        overrides = (
            {} if include_anchor else {"anchor": pa.nulls(len(rows), pa.int32())}
        )
        return pa.record_batch(fields | overrides).to_struct_array()

    location_array = pa.concat_arrays(
        [to_structs(locations, True), to_structs(known_repeats, False)]
    )
    return pa.record_batch(
        {
            "head": pa.concat_arrays(
                [
                    unshared_heads,
                    pa.nulls(len(known_repeats), pa.binary()),
                    shared_heads,
                ]
            ),
            "place": pa.concat_arrays(
                [location_array, pa.nulls(len(shared_heads), location_array.type)]
            ),
        }
    )


def _split_known_repeats(
    data: np.ndarray, locations: np.ndarray, shape: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split locations into those that need an index entry and merged runs of known repeats.

    Only the first two occurrences of a fragment need indexing. Without this, highly repetitive
    text, such as a megabyte of dashes, would need an entry for every byte.
    """
    head_hashes = hash_slices(
        data, locations["anchor"], locations["anchor"] + shape.head_bytes
    )
    shared_indices = np.flatnonzero(~singleton_mask(head_hashes))
    bounds = zip(
        locations["start"][shared_indices],
        locations["stop"][shared_indices] + shape.match_bytes - 1,
    )
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in bounds), np.uint64
    )
    redundant_indices = shared_indices[
        occurrence_numbers(digests, head_hashes[shared_indices]) >= 2
    ]

    is_run_start = run_start_mask(
        redundant_indices - np.arange(len(redundant_indices)),
        locations["owner"][redundant_indices],
    )
    known_repeats = locations[redundant_indices[is_run_start]]
    known_repeats["stop"] = locations["stop"][
        redundant_indices[np.roll(is_run_start, -1)]
    ]
    return np.delete(locations, redundant_indices), known_repeats
