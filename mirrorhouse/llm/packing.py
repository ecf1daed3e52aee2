"""Pack tokenized documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. The shortest pieces share a final class, which is
packed with next-fit. A piece's class depends only on its length, so each task packs its own
documents in a single pass, with one open sequence per class and no shuffle.

A piece just over half the capacity would waste the other half. Such a piece is split at the next
class boundary so that it fills its slot, and the remainder is classified separately.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import list_array, counts_to_offsets
from mirrorhouse.llm.blocks import Batches, map_partitions, text_blocks
from mirrorhouse.llm.corpus import valid_text_bytes
from mirrorhouse.llm.encoders import Encoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
ID_BYTES = 4

_ID_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token index ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Bin packer that splits pieces leaving more than a ``max_waste`` fraction of their slot empty.

    With ``max_waste=1``, only documents over ``capacity`` are split, at the cost of far more padding.
    """

    capacity: int = 2048
    classes: int = 32
    max_waste: float = 1 / 32

    def cut(self, length: int) -> Iterator[int]:
        """Yield the piece lengths for a document of ``length`` tokens."""
        while length:
            slots = self.capacity // length
            fills_slot = (
                slots and slots * length >= (1 - self.max_waste) * self.capacity
            )
            keep_whole = fills_slot or slots >= self.classes
            piece_length = length if keep_whole else self.capacity // (slots + 1)
            yield piece_length
            length -= piece_length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences, yielding each sequence as soon as it is complete."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        next_fit_tokens = 0
        for piece in pieces:
            size_class = min(self.capacity // piece.length, self.classes)
            if size_class == self.classes:
                next_fit_tokens += piece.length
                if next_fit_tokens > self.capacity:
                    yield open_bins.pop(size_class)
                    next_fit_tokens = piece.length
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class < self.classes:
                yield open_bins.pop(size_class)
        yield from self._first_fit(
            piece for open_bin in open_bins.values() for piece in open_bin
        )

    def _first_fit(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        """Repack pieces from the leftover, partially filled sequences with first-fit decreasing."""
        bins, free_space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            bin_idx = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(bins),
            )
            if bin_idx == len(bins):
                bins.append([])
                free_space.append(self.capacity)
            bins[bin_idx].append(piece)
            free_space[bin_idx] -= piece.length
        return bins


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    packer: HarmonicPacker = HarmonicPacker(),
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences: ``sequence_id``, ``n_tokens``, ``ids``, ``pieces``.

    A document is encoded as its token ids followed by ``eos_id``; each token is in exactly one piece.
    ``ids`` holds little-endian unsigned 32-bit integers. It is padded to the capacity unless its
    length is already a power of two. ``pieces`` records which slice of which document is at each
    ``offset``, for building attention masks. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many sequences as needed.
    Null ids are preserved. Duplicate rows are each packed; pieces of equal length are placed in
    ``doc_id`` order. Empty input returns no rows. Other columns are not read.
    """
    eos_bytes = np.array(eos_id, _ID_DTYPE).tobytes()
    pad_bytes = np.array(pad_id, _ID_DTYPE).tobytes()

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            encoded = encoder.encode(block["text"])
            values = encoded.values.to_numpy().astype(_ID_DTYPE)
            bounds = encoded.offsets.to_pylist()
            for doc_id, (doc_start, doc_end) in zip(
                block["doc_id"].to_pylist(), pairwise(bounds)
            ):
                ids = values[doc_start:doc_end].tobytes() + eos_bytes
                doc_tokens = doc_end - doc_start + 1
                start = 0
                for length in packer.cut(doc_tokens):
                    piece_bytes = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                    yield Piece(doc_id, start, length, doc_tokens, piece_bytes)
                    start += length

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        sequences = packer.fill(tokenize_and_split(batches))
        while batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(batch, sequence_ids, packer.capacity, pad_bytes)

    texts = docs.select(docs["doc_id"].cast("bigint"), valid_text_bytes())
    # Sort for determinism, so a retried task produces the same sequences as the original attempt.
    return map_partitions(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their checksum."""
    ids = F.col("ids").substr(
        F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_sequence_batch(
    sequences: list[list[Piece]],
    sequence_ids: Iterator[int],
    capacity: int,
    pad_bytes: bytes,
) -> pa.RecordBatch:
    *columns, _ = zip(*(piece for sequence in sequences for piece in sequence))
    fields = {
        name: pa.array(values, pa.int64())
        for name, values in zip(Piece._fields, columns)
    }
    bounds = counts_to_offsets([len(sequence) for sequence in sequences])
    token_offsets = counts_to_offsets(fields["length"].to_numpy())
    fields["offset"] = pa.array(
        token_offsets[:-1] - np.repeat(token_offsets[bounds[:-1]], np.diff(bounds))
    )
    lengths = np.diff(token_offsets[bounds])
    pad_lengths = np.where(lengths & (lengths - 1), capacity - lengths, 0).tolist()
    return pa.record_batch(
        {
            "sequence_id": list(islice(sequence_ids, len(sequences))),
            "n_tokens": lengths,
            "ids": [
                b"".join([*(piece.ids for piece in sequence), pad_bytes * pad_length])
                for sequence, pad_length in zip(sequences, pad_lengths)
            ],
            "pieces": list_array(pa.record_batch(fields).to_struct_array(), bounds),
        }
    )
