"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with the same words count as one *text*, so any number of copies costs one row.
2. Texts that share a band of their MinHash signatures meet in a bucket. A large bucket loses its
   ``loners`` and is cut into *tiles*, each pairing two blocks of boundedly many texts and words.
3. A tile prunes its pairs by the Bayesian test of ``minhash``. A pair is handled only in the first
   band that it shares, and the survivors are a bitmap per text; pairs never become rows.
4. Only texts with a survivor are fetched. Their tile counts the shared shingles exactly, and gives
   each text's number of links and one edge of a spanning forest.
5. The connected components of those edges are the classes.

Counting every link of ``n`` texts that are all alike takes ``n * n / 2`` comparisons, whatever the
method. Tiles spread that work evenly and do it as matrix products.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range
from mirrorhouse.llm.arrays import (
    binary_array,
    byte_view,
    run_start_mask,
    counts_to_offsets,
    expand_counts,
)
from mirrorhouse.llm.blocks import group_bounds, map_blocks, map_groups
from mirrorhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    document_key,
    select_one_per_key,
    text_bytes,
)
from mirrorhouse.llm.loners import find_isolated_texts
from mirrorhouse.llm.minhash import SIGNATURE_DTYPE, MinHashSearch
from mirrorhouse.llm.words import Words
from mirrorhouse.operators.graph import connected_components
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.workspace import stage, staged_result

_TILE_KEY = ["bucket", "band", "low", "high"]
_SIGNATURE_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id bigint, digest binary, n_words bigint, signature binary"
)
_CANDIDATE_SCHEMA = "bucket bigint, band int, low int, high int, node bigint, slot bigint, partners binary"
_PAIRS_PER_BATCH = 1 << 17
_CELLS_PER_BATCH = 1 << 21


@staged_result
def similar_documents(
    docs: DataFrame,
    search: MinHashSearch = MinHashSearch(),
    block_texts: int = 512,
    block_words: int = 400_000,
) -> DataFrame:
    """Every row's ``doc_id``, ``class_id``, ``n_links``, and whether its class has ``kept`` it.

    Two rows are linked if their similarity is at least the threshold; that is verified on all
    shingles. ``n_links`` counts a row's links, copies included. A class is a connected group of
    links, and its id is its smallest ``doc_id``. The block sizes bound a task's memory and don't
    change the result.

    A text with too few words is one shingle, so it matches only its copies; null and empty texts
    are copies of each other. Long texts are compared whole. A null id loses to any other, and gives
    a null class id where it is alone. Repeated rows are copies, and of rows that tie for the
    smallest id exactly one is kept. No rows give no rows. Other columns are not read.
    """
    keyed = docs.select(*document_key(), docs["doc_id"].cast("bigint"), text_bytes())
    signed = map_blocks(
        keyed, partial(_compute_signatures, search=search), _SIGNATURE_SCHEMA
    )
    rows = stage(signed.withColumn("row", F.monotonically_increasing_id()))
    distinct = rows.groupBy("digest", "n_words", "signature").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*KEY, "row", "doc_id")).alias("first"),
    )
    texts = stage(distinct.withColumn("node", F.monotonically_increasing_id()))

    shared = partial(
        _drop_singleton_buckets, block_texts=block_texts, block_words=block_words
    )
    members = shared(_assign_lsh_buckets(texts, search))
    crowded = members.filter("blocks > 1")
    if (
        words := crowded.select("node", "n_words")
        .distinct()
        .agg(F.sum("n_words"))
        .first()[0]
    ):
        # Crowded texts are often few. Staging shows that, and then the corpus isn't shuffled.
        loners = find_isolated_texts(
            keyed.join(stage(_lookup_node_keys(texts, crowded)), KEY), words, search
        )
        thinned = crowded.drop("blocks").join(loners, "node", "left_anti")
        members = members.filter("blocks = 1").unionByName(shared(thinned))

    tiles = _replicate_to_tiles(members, texts)
    prune = partial(_prune_candidates, search=search)
    survivors = stage(
        map_groups(
            tiles,
            _TILE_KEY,
            prune,
            _CANDIDATE_SCHEMA,
            ["block"],
            "signature",
            balanced=True,
        )
    )
    verify = partial(_verify_candidates, search=search)
    schema = "node bigint, root bigint, links bigint"
    fetched = keyed.join(_lookup_node_keys(texts, survivors), KEY).select(
        "node", "copies", "text"
    )
    with_texts = survivors.join(fetched.dropDuplicates(["node"]), "node")
    links = stage(
        map_groups(with_texts, _TILE_KEY, verify, schema, ["node"], balanced=True)
    )

    return lookup_join(rows, _build_duplicate_clusters(texts, links), "digest").select(
        *KEY,
        "doc_id",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The one row of each class that ``similar_documents`` keeps, with all columns unchanged."""
    return select_one_per_key(docs, similar_documents(docs, **options).filter("kept"))


def _compute_signatures(block: pa.RecordBatch, search: MinHashSearch) -> pa.RecordBatch:
    words = Words(block["text"])
    signatures = search.signatures(words).view(np.uint8)
    offsets = np.arange(len(block) + 1) * signatures.shape[1]
    return pa.record_batch(
        {name: block[name] for name in (*KEY, "doc_id")}
        | {
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(words.hashes, words.first[1:]))
            ),
            "n_words": words.counts,
            "signature": binary_array(signatures.ravel(), offsets),
        }
    )


def _lookup_node_keys(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each of some ``nodes``, its number of ``copies`` and the ``KEY`` of one of them."""
    key = [f"first.{name}" for name in KEY]
    return texts.join(nodes, "node", "left_semi").select("node", "copies", *key)


def _assign_lsh_buckets(texts: DataFrame, search: MinHashSearch) -> DataFrame:
    width = search.band_rows * SIGNATURE_DTYPE.itemsize
    values = F.col("signature").substr(F.col("band") * width + 1, F.lit(width))
    return texts.withColumn("band", explode_range(F.lit(search.bands))).select(
        "node", "n_words", "band", F.xxhash64(values).alias("bucket")
    )


def _drop_singleton_buckets(
    members: DataFrame, block_texts: int, block_words: int
) -> DataFrame:
    """The members that aren't alone in their bucket, with the ``blocks`` that it needs."""
    needed = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("n_words") / block_words)
    )
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("size"),
        F.least(needed, F.count("*")).cast("int").alias("blocks"),
    )
    return stage(
        lookup_join(
            members, buckets.filter("size > 1").drop("size"), ["band", "bucket"]
        )
    )


def _replicate_to_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Each member with its signature, once for every tile that its block is part of."""
    return (
        members.drop("n_words")
        .join(texts.select("node", "signature"), "node")
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", explode_range(F.col("blocks")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _prune_candidates(rows: pa.RecordBatch, search: MinHashSearch) -> pa.RecordBatch:
    """The rows with a surviving pair. Bit ``s`` of ``partners`` stands for ``slot`` ``s``."""
    bounds = group_bounds(rows, _TILE_KEY)
    tile, slot = expand_counts(np.diff(bounds))
    band, block, low, high = (
        rows[name].to_numpy() for name in ("band", "block", "low", "high")
    )
    signatures = (
        byte_view(rows["signature"])[0].view(SIGNATURE_DTYPE).reshape(len(rows), -1)
    )

    # Within one block a row meets those after it; across two, the low block meets the high one.
    end = bounds[tile + 1]
    high_start = (
        bounds[:-1] + np.add.reduceat(block != high, bounds[:-1], dtype=np.int64)
    )[tile]
    begin = np.select(
        [low == high, block == low], [np.arange(len(rows)) + 1, high_start], end
    )

    bitmap_offsets = counts_to_offsets((np.diff(bounds)[tile] + 7) // 8)
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    involved = np.zeros(len(rows), bool)
    portions = np.flatnonzero(
        run_start_mask(np.cumsum(end - begin) // _PAIRS_PER_BATCH)
    )
    for first, last in pairwise([*portions, len(rows)]):
        left, step = expand_counts((end - begin)[first:last])
        pairs = np.array([first + left, begin[first + left] + step])
        left, right = search.prune(
            signatures, search.first_met_in(signatures, pairs, band)
        )
        bits[8 * bitmap_offsets[left] + slot[right]] = involved[left] = involved[
            right
        ] = True

    partners = binary_array(np.packbits(bits), bitmap_offsets)
    columns = {name: rows[name] for name in (*_TILE_KEY, "node")} | {
        "slot": slot,
        "partners": partners,
    }
    return pa.record_batch(columns).filter(involved)


def _verify_candidates(rows: pa.RecordBatch, search: MinHashSearch) -> pa.RecordBatch:
    """Per tile and linked text: its links there, and the least node that they lead to."""
    hashes, offsets = search.shingles(Words(rows["text"]))
    bitmaps, bitmap_offsets = byte_view(rows["partners"])
    node, slot, copies = (rows[name].to_numpy() for name in ("node", "slot", "copies"))
    threshold = Fraction(search.threshold).limit_denominator()
    root = node.copy()
    links = np.zeros(len(rows), np.int64)
    for first, last in pairwise(group_bounds(rows, _TILE_KEY)):
        bitmap = bitmaps[bitmap_offsets[first] : bitmap_offsets[last]].reshape(
            last - first, -1
        )
        survived = np.unpackbits(bitmap, axis=1).view(bool)[:, slot[first:last]]
        shared = _intersection_matrix(
            hashes[offsets[first] : offsets[last]], np.diff(offsets[first : last + 1])
        )
        either = np.add.outer(shared.diagonal(), shared.diagonal()) - shared
        linked = survived & (
            shared * threshold.denominator >= either * threshold.numerator
        )
        linked |= linked.T
        links[first:last] = linked @ copies[first:last]
        root[first:last] = node[first + _label_components(linked)]
    return pa.record_batch({"node": node, "root": root, "links": links}).filter(
        links > 0
    )


def _intersection_matrix(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many distinct shingles each two texts share; the diagonal has each text's own."""
    texts = len(counts)
    order = np.argsort(hashes)
    shingle = np.cumsum(run_start_mask(hashes[order]))
    cells = np.sort(shingle * texts + np.repeat(np.arange(texts), counts)[order])
    shingle, owner = np.divmod(cells[run_start_mask(cells)], texts)
    sizes = np.bincount(owner)

    opens = run_start_mask(shingle)
    is_shared = ~(opens & np.roll(opens, -1))
    shingle = np.cumsum(opens[is_shared]) - 1
    owner = owner[is_shared]
    shared = np.zeros((texts, texts), np.int64)
    portions = np.flatnonzero(run_start_mask(shingle * texts // _CELLS_PER_BATCH))
    for first, last in pairwise([*portions, len(shingle)]):
        has = np.zeros((shingle[last - 1] - shingle[first] + 1, texts), np.float32)
        has[shingle[first:last] - shingle[first], owner[first:last]] = 1
        shared += (has.T @ has).astype(np.int64)
    np.fill_diagonal(shared, sizes)
    return shared


def _label_components(linked: np.ndarray) -> np.ndarray:
    label = np.arange(len(linked))
    while not np.array_equal(
        lower := np.where(linked, label, label[:, None]).min(axis=1), label
    ):
        label = lower[lower]
    return label


def _build_duplicate_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Per ``digest``: the ``n_links`` of each of its rows, and the first row of its class."""
    edges = links.select(F.lit(0).cast("bigint"), "node", "root").toDF(
        "graph", "a", "b"
    )
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges)
    linked = totals.join(components.drop("graph"), "node", "left")
    members = texts.join(linked, "node", "left").select(
        "digest",
        "first",
        F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, leaders, "component").select(
        "digest", "n_links", "leader"
    )
