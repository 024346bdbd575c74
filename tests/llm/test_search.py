"""Tests that exact search matches brute force and approximate search meets its recall target with exact scores."""

from __future__ import annotations

from functools import partial
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.approximate_search import build_index, find_nearest_neighbours
from closebook.llm.exact_search import exact_top_k, find_initial_candidates, quantized
from closebook.llm.statements import EXACT_NEIGHBOURS_SQL
from closebook.llm.vectors import pack_blocks, build_query_blocks
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.rows import create_embeddings_df, with_conflicting_columns

HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [nan, 1.0]),
    (930, [-inf, 1.0]),
    (None, [9.0, 9.0]),
]


def integer_product(left, right) -> int:
    return min(
        max(
            sum(floor(256 * x) * floor(256 * y) for x, y in zip(left, right)), -(2**63)
        ),
        2**63 - 1,
    )


def product(left, right) -> float:
    return sum(x * y for x, y in zip(left, right))


def brute_force(rows, query_stride: int, k: int, score_fn) -> list[tuple]:
    valid_vectors = {
        n: v
        for n, v in rows
        if None not in (n, v) and all(x is not None and isfinite(x) for x in v)
    }
    hits = []
    for query_id in sorted(n for n in valid_vectors if n % query_stride == 0):
        ranked = sorted(
            (-score_fn(valid_vectors[query_id], vector), n)
            for n, vector in valid_vectors.items()
            if n != query_id
        )
        hits += [
            (query_id, rank, n, -negated_score)
            for rank, (negated_score, n) in enumerate(ranked[:k], 1)
        ]
    return hits


def recall(actual, expected) -> float:
    return len({hit[::2] for hit in actual} & {hit[::2] for hit in expected}) / len(
        expected
    )


@pytest.mark.parametrize(("lists", "block_queries"), [(2, 8192), (5, 15)])
def test_exact_search_matches_brute_force_on_edge_case_rows(
    spark, lists, block_queries
):
    rng = np.random.default_rng(lists)
    rows = list(enumerate(rng.normal(size=(150, 12)).tolist()))
    rows += [(n, rows[0][1]) for n in range(150, 220)]
    rows += [
        (300, 12 * [0.0]),
        (310, []),
        (320, [-0.001, 3.0]),
        (330, [1e30, -1e9]),
        (331, [3e6 + 0.1]),
        rows[7],
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows + INVALID_VECTORS), "vector", "score", "rank"
    )
    result_df = exact_top_k(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        4,
        lists=lists,
        block_queries=block_queries,
    )
    assert values(result_df, *HIT_COLUMNS) == brute_force(rows, 10, 4, integer_product)


def test_exact_search_with_few_rows_or_only_negative_scores(spark):
    embeddings_df = create_embeddings_df(
        spark, [(0, [1.0, 1.0]), (1, [-1.0, -0.5]), (2, [0.5, -1.0]), (3, [-2.0, 0.5])]
    )
    expected = [(0, 1, 2, -32768), (0, 2, 1, -98304), (0, 3, 3, -98304)]
    for k in (2, 5):
        assert (
            values(
                exact_top_k(embeddings_df, embeddings_df.filter("vec_id = 0"), k),
                *HIT_COLUMNS,
            )
            == expected[:k]
        )


def test_empty_input_returns_no_hits(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    assert (
        exact_top_k(empty_df, empty_df, 5).collect()
        == exact_top_k(empty_df, single_row_df, 5).collect()
        == []
    )
    assert (
        find_nearest_neighbours(build_index(empty_df, 5), single_row_df, 5).collect()
        == []
    )
    assert find_nearest_neighbours(
        build_index(single_row_df, 5), empty_df, 5
    ).columns == list(HIT_COLUMNS)


def test_query_blocks_do_not_multiply_jobs_or_require_broadcast(spark, monkeypatch):
    sc = spark.sparkContext
    rows = list(enumerate(np.random.default_rng(1).normal(size=(40, 4)).tolist()))
    embeddings_df = create_embeddings_df(spark, rows)
    job_counts = []
    monkeypatch.delattr(type(sc), "broadcast")
    for block_queries in (40, 2):
        sc.setJobGroup(
            job_group := f"blocks of {block_queries} queries", "exact search"
        )
        result_df = exact_top_k(
            embeddings_df, embeddings_df, 3, block_queries=block_queries, block_rows=9
        )
        assert values(result_df, *HIT_COLUMNS) == brute_force(
            rows, 1, 3, integer_product
        )
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[1] <= job_counts[0] + 2


def test_cutoff_prunes_most_shards_from_second_pass(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(3000, 16)).tolist()))
    embeddings_df = create_embeddings_df(spark, rows)
    quantize = partial(quantized, scale=256)
    vectors_df = embeddings_df.withColumnRenamed("embedding", "vector")
    query_blocks = build_query_blocks(
        vectors_df.filter("vec_id % 50 = 0"), 60, 60, quantize
    )
    candidates = find_initial_candidates(
        pack_blocks(vectors_df, 500, quantize), query_blocks, k=5, lists=2
    )
    assert 0 < candidates.open.count() < 60 * 3 / 2


def test_threshold_pass_finds_row_missing_from_initial_candidates(spark):
    unbalanced_rows = [(n, [4.0, -4.0] if n % 2 else [-4.0, 4.0]) for n in range(2, 60)]
    embeddings_df = create_embeddings_df(
        spark, [(0, [1.0, 1.0]), (99, [0.5, 0.5]), *unbalanced_rows]
    )
    assert values(
        exact_top_k(embeddings_df, embeddings_df.filter("vec_id = 0"), 2), *HIT_COLUMNS
    ) == [(0, 1, 99, 65536), (0, 2, 2, 0)]


def test_high_dimensional_vectors_are_not_truncated(spark):
    rows = [
        (n, [1.0, *20_000 * [0.0], float(last)]) for n, last in enumerate([1, -3, 2])
    ] + [(3, [2.0])]
    embeddings_df = create_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id = 0")
    assert values(
        exact_top_k(embeddings_df, queries_df, 3), *HIT_COLUMNS
    ) == brute_force(rows, 9, 3, integer_product)
    assert values(
        find_nearest_neighbours(build_index(embeddings_df, 3), queries_df, 3),
        *HIT_COLUMNS,
    ) == brute_force(rows, 9, 3, product)


def test_exact_query_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        queries.exact_neighbours(spark, large_dir),
        run_sql(EXACT_NEIGHBOURS_SQL, large_dir),
    )


def test_approximate_search_scans_few_rows_for_clustered_vectors_with_varying_norms(
    spark,
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 16)).repeat(30, axis=0) + 0.15 * rng.normal(
        size=(1800, 16)
    )
    vectors *= rng.uniform(0.8, 1, (1800, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_embeddings_df(spark, rows)
    index = build_index(embeddings_df, 10)
    hits = values(
        find_nearest_neighbours(
            index, embeddings_df.filter("vec_id % 20 = 0"), 10, block_queries=50
        ),
        *HIT_COLUMNS,
    )
    assert (
        recall(hits, brute_force(rows, 20, 10, product)) >= 0.9
        and index.sample_recall >= 0.96
    )
    assert [hit[3] for hit in hits] == pytest.approx(
        [vectors[hit[0]] @ vectors[hit[2]] for hit in hits], abs=1e-14
    )
    buckets = index.family.buckets(vectors)
    scanned_fractions = [
        np.isin(buckets, probes).any(axis=1).mean()
        for probes in index.family.probes(vectors[::20])
    ]
    assert np.mean(scanned_fractions) < 0.2 and values(index.blocks, "sum(size)") == [
        len(rows)
    ]


def test_approximate_search_ranks_all_valid_rows_of_small_edge_case_input(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-4.0]),
        (10, [0.0, -0.25, 8.0]),
        (1, [2.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*rows, (20, [0.0, -0.0]), (30, []), *INVALID_VECTORS]
        ),
        "buckets",
        "probes",
    )
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, 2), embeddings_df.filter("vec_id % 10 = 0"), 20
    )
    assert values(result_df, *HIT_COLUMNS) == brute_force(rows, 10, 20, product)


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vector = np.random.default_rng(6).normal(size=33).tolist()
    embeddings_df = create_embeddings_df(spark, [(n, vector) for n in range(500)])
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, 3), embeddings_df.filter("vec_id IN (1, 400)"), 3
    )
    assert [hit[2] for hit in values(result_df, *HIT_COLUMNS)] == [0, 2, 3, 0, 1, 2]


def test_approximate_query_meets_recall_target(spark, large_dir):
    rows = values(
        spark.read.parquet(f"{large_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    actual = values(queries.approximate_neighbours(spark, large_dir), *HIT_COLUMNS)
    expected = brute_force(rows, 20, 20, product)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected] and recall(
        actual, expected
    ) >= 0.9
