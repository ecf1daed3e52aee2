"""Test distributed operators against brute force, using small chunks to exercise boundaries."""

import statistics
from collections import defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorhouse.operators import diff, graph
from mirrorhouse.operators.clustering import fit_centers
from mirrorhouse.operators.joins import fan_out_join
from mirrorhouse.operators.keys import find_minimal_keys
from mirrorhouse.operators.ordering import SortedRows, exact_medians
from mirrorhouse.operators.similarity import jaccard_join, generate_candidate_pairs
from mirrorhouse.session import temporary_settings
from tests.support.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_partition_fraction(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    rows = [("hot" if n % 10 else f"g{n % 70}", n * 7919 % 5003) for n in range(5003)]
    sorted_rows = SortedRows(
        spark.createDataFrame(rows, "g string, v long"), ["v"], ["g"]
    )
    groups = defaultdict(list)
    for group, value in sorted(rows):
        groups[group].append((group, value, len(groups[group]) + 1))
    assert_rows_equal(
        sorted_rows.numbered("n"), [row for group in groups.values() for row in group]
    )
    assert largest_partition_fraction(sorted_rows.rows) < 0.3


def test_exact_medians(spark):
    rng = Random(1)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)] for size in range(1, 12)
    }
    groups[99] = [rng.random() for _ in range(3000)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows.append((100, None))
    medians = exact_medians(
        spark.createDataFrame(rows, "g long, v double"), ["g"], "v", "median"
    )
    assert_rows_equal(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_exact_medians_uses_distributed_sort_only_for_large_groups(spark):
    rng = Random(2)
    groups = {
        size: [rng.randrange(9) / 10 for _ in range(size)] for size in range(1, 12)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, (100, None), (None, 1.0)], "g long, v double")
    with patch(
        "mirrorhouse.operators.ordering.SortedRows", wraps=SortedRows
    ) as sort_spy:
        medians = exact_medians(df, ["g"], "v", "median", group_rows=7)
    assert dict(medians.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }
    assert {row.g for row in sort_spy.call_args.args[0].collect()} == {8, 9, 10, 11}


def test_fan_out_join_splits_skewed_key_across_partitions(spark):
    rows_with_duplicates = [(min(n, 3) or None, n % 190) for n in range(200)]
    left = spark.createDataFrame(rows_with_duplicates, "k long, a long")
    right = spark.createDataFrame(
        [(min(n, 3) or None, n) for n in range(60)], "k long, b long"
    )
    joined = fan_out_join(left, right, ["k"], tile_rows=10)
    assert_rows_equal(joined, left.join(right, "k").collect())
    assert largest_partition_fraction(joined) < 0.3


@pytest.mark.parametrize("chunk_rows", [1, 40, 10_000])
def test_find_roots(spark, chunk_rows):
    rng = Random(chunk_rows)
    parents = {
        n: rng.choice([None, 7, *rng.sample(range(-160, 160), 9)])
        for n in range(-150, 150)
    }
    chain = rng.sample(range(1000, 1400), 400)
    cycle = rng.sample(range(2000, 2050), 50)
    parents |= (
        dict(zip(chain, [None, *chain]))
        | dict(zip(cycle, [cycle[-1], *cycle]))
        | {5: 5}
    )

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return "rooted" if parents[node] is None else "orphaned", node, depth
            node = parents[node]
        return "cycle", None, None

    nodes = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert_rows_equal(
        graph.find_roots(nodes, chunk_rows),
        [(node, *find_root(node)) for node in parents],
    )


def test_ancestors_are_distinct_with_chains_cycles_and_multiple_parents(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(100, 120)] + [
        (200 + n, 200 + (n + 1) % 9) for n in range(9)
    ]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(40)]
    closure = set(edges)
    while (
        new_pairs := {(a, c) for a, b in closure for via, c in edges if via == b}
        - closure
    ):
        closure |= new_pairs
    df = spark.createDataFrame([*edges, (None, 1), (1, None)], "node long, parent long")
    assert_rows_equal(graph.find_ancestors(df), [(a, b) for a, b in closure if a != b])


@pytest.mark.parametrize("chunk_rows", [3, 10_000])
def test_connected_components(spark, chunk_rows):
    rng = Random(chunk_rows)
    path = rng.sample(range(-100, 100), 200)
    edges = [(1, a, b) for a, b in zip(path, path[1:])] + [
        (2, 2**62, n) for n in range(200)
    ]
    for _ in range(200):
        edges.append((rng.randrange(3, 9), rng.randrange(60), rng.randrange(60)))
    components = {}
    for key, a, b in edges:
        merged = components.get((key, a), {a}) | components.get((key, b), {b})
        components |= {(key, node): merged for node in merged}
    labelled = [
        (key, node, min(members)) for (key, node), members in components.items()
    ]
    expected = [
        (key, node, component_id)
        for key, node, component_id in labelled
        if node != component_id
    ]
    df = spark.createDataFrame(edges, "graph long, a long, b long")
    assert_rows_equal(graph.connected_components(df, chunk_rows), expected)


@pytest.mark.parametrize(
    "threshold, crowd", [(0.3, 1000), (0.7, 1000), (1.0, 1000), (0.7, 0), (0.3, 1)]
)
def test_jaccard_join_finds_all_similar_pairs(spark, threshold, crowd):
    rng = Random(5)
    token_sets = [set(), set()]
    for size in [
        1,
        1,
        2,
        3,
        7,
        10,
        10,
        21,
        22,
        23,
        24,
        30,
        60,
        88,
        92,
        95,
        130,
        370,
    ] * 3:
        base_tokens = rng.sample(range(4 * size), size)
        shared_tokens = base_tokens[
            : rng.choice([size, -(-size * 7 // 10), rng.randint(1, size)])
        ]
        pair = [
            set(base_tokens),
            {*shared_tokens, *rng.sample(range(900), rng.choice([0, 0, size // 8]))},
        ]
        token_sets += rng.sample(pair, 2)
    expected = [
        (i, j, similarity)
        for i, a in enumerate(token_sets[::2])
        for j, b in enumerate(token_sets[1::2])
        if a and (similarity := len(a & b) / len(a | b)) >= threshold
    ]
    rows = [
        (n % 2 == 0, n // 2, list(map(str, tokens)))
        for n, tokens in enumerate(token_sets)
    ]
    df = spark.createDataFrame(rows, "is_left boolean, id long, tokens array<string>")
    assert_rows_equal(jaccard_join(df, threshold, crowd), expected)


def test_candidate_pairs_scale_near_linearly_with_shared_boilerplate(spark):
    def count_candidate_pairs(row_count: int) -> int:
        # 45 shared and 10 pair-specific tokens give non-matching rows a Jaccard similarity
        # of 0.69. Each row has exactly one true match.
        pair_tokens = "sequence(100 + id div 2 * 10, 109 + id div 2 * 10)"
        tokens = f"transform(concat(sequence(1L, 45L), {pair_tokens}), token -> xxhash64(token))"
        df = spark.range(2 * row_count).selectExpr("id % 2 = 0", "id div 2", tokens)
        pairs = generate_candidate_pairs(
            df.toDF("is_left", "id", "tokens"), 0.7, crowd=1000
        ).collect()
        assert {(row.left_id, row.right_id) for row in pairs} == {
            (n, n) for n in range(row_count)
        }
        return len(pairs)

    assert count_candidate_pairs(800) < 5 * count_candidate_pairs(200)


@pytest.mark.parametrize("shards", [1, 40])
def test_find_minimal_keys_detects_duplicates_across_shards(spark, shards):
    rows = [[n, n % 7, n % 11, n % 13, min(n, 898), 0] for n in range(900)]
    records = spark.createDataFrame(
        [(1, shards, list(map(str, row))) for row in rows * 2],
        "file_id long, shards int, fields array<string>",
    )
    expected = [[0], [1, 4], [2, 4], [3, 4], [1, 2, 3]]
    assert_rows_equal(
        find_minimal_keys(records),
        [(1, column_indices, 900) for column_indices in expected],
    )


def test_fit_centers_returns_means_of_well_separated_clusters(spark):
    rng = np.random.default_rng(0)
    blobs = [rng.normal(center, 0.3, (400, 2)) for center in ([0, 0], [0, 4], [6, 6])]
    points = spark.createDataFrame(np.vstack(blobs).tolist(), "x double, y double")
    centers = fit_centers(points, ["x", "y"], k=3)
    assert centers == pytest.approx(np.array([blob.mean(axis=0) for blob in blobs]))


def table(spark, texts, column_name="v"):
    return spark.createDataFrame([(text,) for text in texts], f"`{column_name}` string")


def test_diff_keeps_only_rows_that_occur_once(spark):
    left = table(spark, "abbcce", "a.b")
    right = table(spark, "acd", "a.b")
    assert_rows_equal(
        diff.diff_tables(left, right), [("d", "from_DHUB"), ("e", "from_EDW")]
    )
    assert_rows_equal(
        diff.diff_tables(right, left), [("d", "from_EDW"), ("e", "from_DHUB")]
    )
    assert diff.diff_tables(left, left).isEmpty()


def test_diff_aligns_columns_by_case_sensitive_name(spark):
    left = spark.createDataFrame([("1", "2")], "a string, b string")
    right = spark.createDataFrame([("x", "2", "1")], "extra string, b string, a string")
    assert diff.diff_tables(left, right).isEmpty()
    with pytest.raises(ValueError, match="lacks"):
        diff.diff_tables(left, right.withColumnRenamed("a", "A"))


def test_diff_does_not_overwrite_existing_source_column(spark):
    left = table(spark, "a", "source")
    right = table(spark, "", "source")
    with pytest.raises(ValueError, match="source_column"):
        diff.diff_tables(left, right)
    assert_rows_equal(
        diff.diff_tables(left, right, source_column="side"), [("a", "from_EDW")]
    )


def test_blank_rows_count_toward_html_sample_size(spark):
    rows = [
        (n * 3, "<p>x" if n == 9 else None, "<p>x" if n == 10 else "")
        for n in range(12)
    ]
    df = spark.createDataFrame(rows[::-1], "row_no long, tenth string, eleventh string")
    assert diff.detect_html_columns(df, ["tenth", "eleventh"], "row_no") == ["tenth"]
