"""SentencePiece encoding via a sharded lookup table of distinct words, plus decoding.

If no piece can cross a whitespace marker, a text's token ids are the concatenated ids of its
marker-prefixed words.

1. Each block of texts is dictionary-encoded as its distinct words and a *layout*: the word index at
   each position. Blocks are bucketed, so layouts are never shuffled.
2. Words are hash-partitioned into shards. Each shard tokenizes a distinct word once for the whole
   corpus and responds to every block that requested it. A block requests each word only once, so
   the most frequent word causes no more skew than any other word present in every block.
3. Responses are joined back to their block, and the layout restores the token order.

Only the model is broadcast.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    binary_array,
    byte_view,
    run_start_mask,
    hash_slices,
    list_array,
    counts_to_offsets,
)
from mirrorhouse.llm.blocks import Batches, map_blocks, map_partitions
from mirrorhouse.llm.corpus import valid_text_bytes
from mirrorhouse.llm.encoders import SentencePieceEncoder, gather_token_ids
from mirrorhouse.llm.store import default_buckets, read_bucketed, write_bucketed
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import new_scratch_path, ship_package

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, bounds array<bigint>, layout binary, shards binary,"
    " requests array<struct<shard: int, lengths: binary, words: binary>>"
)
_RESPONSE_SCHEMA = "block bigint, shard int, lengths binary, ids binary"
_WORDS_PER_BATCH = 1 << 17


def encode_documents(
    docs: DataFrame,
    encoder: SentencePieceEncoder,
    with_decoded: bool = False,
    shards: int | None = None,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and, optionally, the ``decoded`` text.

    Each task holds the distinct words of one shard; ``shards`` defaults to the number of shuffle
    partitions. A null or empty text has no ids and decodes to the empty string; long texts are not
    truncated. Null document ids and duplicate rows are preserved. Empty input gives empty output.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    shards = shards or get_parallelism(spark)
    scratch_path = new_scratch_path(spark)
    # Blocks are few and large, so use extra buckets to reduce hash collisions.
    buckets = default_buckets(spark, per_task=4)
    texts = docs.select(docs["doc_id"].cast("bigint"), valid_text_bytes())
    build_layout = partial(_build_block_layout, encoder=encoder, shards=shards)
    layouts = map_blocks(texts, build_layout, _BLOCK_SCHEMA, block_bytes)
    keyed_layouts = layouts.withColumn("block", F.monotonically_increasing_id())
    write_bucketed(keyed_layouts, scratch_path, "block", buckets)
    blocks = read_bucketed(
        spark, scratch_path, f"{_BLOCK_SCHEMA}, block bigint", "block", buckets
    )

    requests = blocks.select("block", F.inline("requests")).repartitionById(
        shards, F.col("shard")
    )
    responses = map_partitions(
        requests, partial(_encode_shard, encoder=encoder), _RESPONSE_SCHEMA
    )
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "lengths", "ids")))
    grouped = responses.repartition(buckets, "block").groupBy("block")
    block_responses = grouped.agg(sorted_responses.alias("answers"))

    joined = blocks.drop("requests").join(
        block_responses.hint("merge"), "block", "left"
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    assemble = partial(_assemble_documents, decoder=encoder if with_decoded else None)
    return map_partitions(joined, assemble, schema)


def decode_ids(
    df: DataFrame, encoder: SentencePieceEncoder, ids: str | Column = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text of a token id array. Nulls are preserved."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return encoder.decode(token_ids)

    return df.withColumn("decoded", decode(ids))


def _build_block_layout(
    block: pa.RecordBatch, encoder: SentencePieceEncoder, shards: int
) -> pa.RecordBatch:
    """Encode a block as one row: word indices in ``layout``, each word's shard in ``shards``."""
    chunks = encoder.split(block["text"])
    data, offsets = byte_view(chunks.distinct)
    shard_ids = (hash_slices(data, offsets[:-1], offsets[1:]) % shards).astype(np.int32)
    # Give frequent words small indices and break ties by shard, so both arrays compress well.
    by_frequency = np.lexsort([shard_ids, -np.bincount(chunks.layout)])
    order = by_frequency[np.argsort(shard_ids[by_frequency], kind="stable")]

    data, offsets = byte_view(chunks.distinct.take(order))
    requests = [
        {
            "shard": shard_ids[order[start]],
            "lengths": _deflate(np.diff(offsets[start : end + 1])),
            "words": zstandard.compress(data[offsets[start] : offsets[end]]),
        }
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shard_ids[order])), len(order)]
        )
    ]
    request_type = pa.struct(
        {"shard": pa.int32(), "lengths": pa.binary(), "words": pa.binary()}
    )
    return pa.record_batch(
        {
            "doc_ids": list_array(block["doc_id"], np.array([0, len(block)])),
            "bounds": [chunks.bounds],
            "layout": [_deflate(np.argsort(by_frequency)[chunks.layout])],
            "shards": [_deflate(shard_ids[by_frequency])],
            "requests": pa.array([requests], pa.list_(request_type)),
        }
    )


def _encode_shard(batches: Batches, encoder: SentencePieceEncoder) -> Batches:
    """Tokenize the words requested from one shard, caching each word's token ids as bytes."""
    cache: dict[bytes, bytes] = {}

    def encode_request(lengths: bytes, compressed: bytes) -> tuple[bytes, bytes]:
        words = _split_bytes(
            zstandard.decompress(compressed), counts_to_offsets(_inflate(lengths))
        )
        if uncached := [word for word in words if word not in cache]:
            ids = encoder.segment(pa.array(uncached, pa.binary()))
            values = ids.values.to_numpy().tobytes()
            cache.update(
                zip(uncached, _split_bytes(values, 4 * ids.offsets.to_numpy()))
            )
        encoded = [cache[word] for word in words]
        counts = np.fromiter(map(len, encoded), np.int32) // 4
        return _deflate(counts), _deflate(np.frombuffer(b"".join(encoded), np.int32))

    for batch in filter(len, batches):
        request_columns = batch["lengths"].to_pylist(), batch["words"].to_pylist()
        counts, ids = zip(*map(encode_request, *request_columns))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "shard": batch["shard"],
                "lengths": counts,
                "ids": ids,
            }
        )


def _assemble_documents(
    batches: Batches, decoder: SentencePieceEncoder | None
) -> Batches:
    empty = np.empty(0, np.int32)
    for block in (row for batch in batches for row in batch.to_struct_array()):
        responses = block["answers"].as_py() or []
        lengths, values = (
            np.concatenate(
                [empty, *(_inflate(response[name]) for response in responses)]
            )
            for name in ("lengths", "ids")
        )
        ids_by_word = list_array(values, counts_to_offsets(lengths))
        response_indices = np.argsort(
            np.argsort(_inflate(block["shards"].as_py()), kind="stable")
        )
        layout = response_indices[_inflate(block["layout"].as_py())]
        bounds = block["bounds"].values.to_numpy()
        batch_starts = np.flatnonzero(run_start_mask(bounds[:-1] // _WORDS_PER_BATCH))
        for start, end in pairwise([*batch_starts, len(bounds) - 1]):
            ids = gather_token_ids(ids_by_word, layout, bounds[start : end + 1])
            columns = {"doc_id": block["doc_ids"].values[start:end], "ids": ids}
            yield pa.record_batch(
                columns | ({"decoded": decoder.decode(ids)} if decoder else {})
            )


def _split_bytes(data: bytes, offsets: np.ndarray) -> list[bytes]:
    values = binary_array(np.frombuffer(data, np.uint8), offsets)
    return values.to_numpy(zero_copy_only=False).tolist()


def _deflate(values: np.ndarray) -> bytes:
    """Compress small integers with zstd after grouping bytes by significance (byte shuffle)."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _inflate(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.copy().view("<i4").ravel()
