"""An exact Jaccard similarity join that avoids a cross join.

Tokens are sorted from rarest to most common. Two similar sets must share at least ``k + 1`` tokens
in their prefixes (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). When tokens are
hashed into ``k`` classes, two of those must fall into the same class, so only sets that share such
a pair of rare tokens become candidates. A 64-bit bitmap per set then prunes most dissimilar pairs
before their tokens are fetched (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).

Rows dominated by the same boilerplate text have it in their prefixes, so they would all be paired.
Sets with such a *hot* signature are subdivided by the number of tokens after each prefix token,
which bounds the overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). This positional filter is applied to whole subgroups, so rows with too little overlap beyond
the boilerplate are never paired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range, evaluate_once
from mirrorhouse.operators.diff import count_rows_by_side
from mirrorhouse.operators.joins import fan_out_join, lookup_join
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import checkpoint, stage

# Columns carried with each signature, enough to bound a pair's similarity without its tokens.
_SET_COLUMNS = ["id", "size", "shareable", "parity"]
_PAIR_COLUMNS = [
    f"{side}_{column}" for side in ("left", "right") for column in _SET_COLUMNS
]


def jaccard_join(sets: DataFrame, threshold: float, crowd: int = 1000) -> DataFrame:
    """Return all pairs of left and right sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` must have ``is_left``, an ``id`` that is unique per side, and distinct ``tokens``. The
    result has ``left_id``, ``right_id`` and ``similarity``. Tokens are compared by 64-bit hash.
    Signatures that would generate more than ``crowd`` candidate pairs are subdivided.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashes = F.transform("tokens", lambda token: F.xxhash64(token))
    sets = checkpoint(sets.withColumn("tokens", hashes))
    filtered_pairs = generate_candidate_pairs(sets, threshold, crowd).filter(
        _jaccard_similarity(_max_overlap()) >= threshold
    )
    candidates = filtered_pairs.select("left_id", "right_id").distinct()

    left_df, right_df = _split_sides(
        sets.withColumn("size", F.size("tokens")), "id", "size", "tokens"
    )
    return (
        candidates.join(left_df, "left_id")
        .join(right_df, "right_id")
        .withColumn(
            "shared",
            evaluate_once(F.size(F.array_intersect("left_tokens", "right_tokens"))),
        )
        .select(
            "left_id",
            "right_id",
            _jaccard_similarity(F.col("shared")).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def generate_candidate_pairs(
    sets: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Generate candidate pairs from sets of hashed ``tokens``. The result may have duplicates."""
    ranked = checkpoint(_rank_tokens_by_rarity(sets))
    signatures = checkpoint(_compute_signatures(ranked, threshold))
    pair_counts = count_rows_by_side(signatures, ["signature"]).select(
        "signature", _pair_count()
    )
    matched = signatures.join(stage(pair_counts.filter("pairings > 0")), "signature")
    left_df, right_df = _split_sides(
        matched.filter(F.col("pairings") <= crowd), *_SET_COLUMNS
    )
    direct_pairs = left_df.join(right_df, "signature").select(_PAIR_COLUMNS)

    hot_set_ids = (
        matched.filter(F.col("pairings") > crowd).select("is_left", "id").distinct()
    )
    hot_sets = stage(ranked.join(hot_set_ids, ["is_left", "id"]))
    return (
        direct_pairs
        if hot_sets.isEmpty()
        else direct_pairs.union(_subdivide(hot_sets, threshold))
    )


def _subdivide(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by applying the positional filter to subgroups.

    A pair is kept if it could reach ``threshold`` when a shared prefix token is its first match.
    """
    prefix = F.slice(
        "ranked", 1, F.size("ranked") - _min_overlap(F.col("size"), threshold) + 1
    )
    tokens = sets.select(
        "is_left", *_SET_COLUMNS, F.posexplode(prefix).alias("place", "token")
    )
    members = tokens.withColumn("rest", F.col("shareable") - F.col("place")).drop(
        "place"
    )
    subgroups = stage(members.select("is_left", "token", "size", "rest").distinct())
    subgroup_pairs = fan_out_join(
        *_split_sides(subgroups, "size", "rest"), ["token"]
    ).filter(_jaccard_similarity(F.least("left_rest", "right_rest")) >= threshold)
    left_df, right_df = _split_sides(members, *_SET_COLUMNS, "rest")
    left_candidates = stage(
        left_df.join(subgroup_pairs, ["token", "left_size", "left_rest"])
    )
    return fan_out_join(
        left_candidates, right_df, ["token", "right_size", "right_rest"]
    ).select(_PAIR_COLUMNS)


def _pair_count() -> Column:
    return (F.col("left_count").cast("double") * F.col("right_count")).alias("pairings")


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (F.col("left_size") + F.col("right_size") - overlap)


def _max_overlap() -> Column:
    """Return an upper bound on a pair's overlap. Each differing bit implies an unshared token."""
    hamming_distance = F.bit_count(
        F.col("left_parity").bitwiseXOR(F.col("right_parity"))
    )
    left = F.col("left_shareable")
    right = F.col("right_shareable")
    return F.least(left, right, (left + right - hamming_distance) / 2)


def _split_sides(df: DataFrame, *columns: str) -> list[DataFrame]:
    """Split ``df`` into left and right rows, prefixing ``columns`` with the side name."""
    return [
        df.filter(F.col("is_left") == (side == "left"))
        .drop("is_left")
        .withColumnsRenamed({column: f"{side}_{column}" for column in columns})
        for side in ("left", "right")
    ]


def _rank_tokens_by_rarity(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its token hashes, sorted rarest first, as ``ranked``.

    Tokens that occur on only one side count as the rarest, but are omitted because they can never
    match. Each remaining token flips one bit of the set's ``parity`` bitmap.
    """
    tokens = sets.select(
        "is_left",
        "id",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    frequencies = count_rows_by_side(tokens, ["token"]).select("token", _pair_count())
    ranked = F.sort_array(F.collect_list(F.struct("pairings", "token")))["token"]
    parity = F.bit_xor(F.expr("shiftleft(1L, int(token & 63))"))
    return (
        lookup_join(tokens, frequencies.filter("pairings > 0"), "token")
        .repartition(get_parallelism(sets.sparkSession), "is_left", "id")
        .groupBy("is_left", "id", "size")
        .agg(
            ranked.alias("ranked"),
            F.count("*").alias("shareable"),
            parity.alias("parity"),
        )
    )


def _compute_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Hash each pair of same-class tokens in a set's prefix into a signature.

    Larger sets use more classes, which keeps the number of pairs linear in the set size. The left
    set determines the ``level``, so a right set emits signatures for every level that a match could
    have. At level 0 one shared token is enough, so each token is paired with itself.
    """
    size, overlap, level, num_classes = map(
        F.col, ("size", "overlap", "level", "classes")
    )
    candidate_levels = F.sequence(
        _partition_level(_min_overlap(overlap, threshold)), _partition_level(size)
    )
    levels = F.when(F.col("is_left"), F.array(_partition_level(overlap))).otherwise(
        candidate_levels
    )
    min_prefix_overlap = F.when(level == 0, 1).otherwise(num_classes + 1)
    prefix = F.slice("ranked", 1, F.size("ranked") - overlap + min_prefix_overlap)
    class_tokens = F.filter(
        prefix, lambda token: F.pmod(token, num_classes) == F.col("class")
    )
    second_tokens = F.when(level == 0, F.array("first")).otherwise(
        F.slice("front", 1, F.col("place"))
    )
    return (
        sets.withColumn("overlap", _min_overlap(size, threshold))
        .filter(F.size("ranked") >= overlap)
        .withColumn("level", F.explode(levels))
        .withColumn("classes", F.ceil(F.pow(F.lit(4), level - 1)).cast("int"))
        .withColumn("class", explode_range(num_classes))
        .withColumn("front", evaluate_once(class_tokens))
        .select("*", F.posexplode("front").alias("place", "first"))
        .withColumn("second", F.explode(second_tokens))
        .select(
            "is_left",
            *_SET_COLUMNS,
            F.xxhash64("level", "first", "second").alias("signature"),
        )
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum overlap needed to reach ``threshold``, with an epsilon for rounding."""
    return F.ceil(size * threshold - 1e-9).cast("int")


def _partition_level(overlap: Column) -> Column:
    """Return the partition level for ``overlap``.

    Level ``n`` has ``4 ** (n - 1)`` classes, at most about a quarter of the overlap.
    """
    log4 = F.shiftright(F.length(F.bin(overlap)) - 1, 1)
    return F.when(overlap <= 1, 0).otherwise(F.greatest(log4, F.lit(1)))
