"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from closebook.llm import queries, simhash
from closebook.llm.components import connected_components
from closebook.session import create_local_df
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    generate_prose,
    count_text_shuffles,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_component_roots(fingerprints, radius: int = 4) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbours = [
                candidate
                for candidate in fingerprints
                if candidate not in roots
                and ((node ^ candidate) & ALL_BITS).bit_count() <= radius
            ]
            roots.update(dict.fromkeys(neighbours, root))
            queue += neighbours
    return roots


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(set(fingerprints))
    min_doc_id_by_root = {}
    for doc_id, fingerprint in sort_rows(
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] is not None
    ):
        min_doc_id_by_root.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (row[0], f"{fingerprint:016x}", min_doc_id_by_root.get(roots[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    )


def edge_case_rows() -> list[tuple]:
    words = generate_prose(1, 600).split()
    rows = [
        (n + 10, " ".join([*words[: n * 9], "changed", *words[n * 9 :]]))
        for n in range(40)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, " \t\n"),
        (63, "One two"),
        (64, "one\x0bTWO "),
        (65, "É"),
        (66, "é"),
    ]
    return rows + [
        (None, rows[0][1]),
        (None, "alone"),
        *2 * [rows[0]],
        (63, "another text"),
        (70, generate_prose(2, 120_000)),
    ]


def test_masks_cover_every_four_bit_difference():
    masks = simhash.build_covering_masks(range(64), 4)
    uncovered = np.array(
        [
            a | b | c | d
            for a, b, c, d in combinations([1 << bit for bit in range(64)], 4)
        ],
        np.uint64,
    )
    for mask in masks:
        uncovered = uncovered[uncovered & np.uint64(mask) != 0]
        excluded_bits = [bit for bit in range(64) if not mask >> bit & 1]
        assert all(
            64 - (mask | refinement_mask).bit_count() <= 16
            for refinement_mask in simhash.build_covering_masks(excluded_bits, 4)
        )
    assert len(masks) == 31 and not len(uncovered)


@pytest.mark.parametrize("max_bucket", [2048, 3])
def test_connects_all_pairs_within_hamming_radius_even_in_oversized_buckets(
    spark, max_bucket
):
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(fingerprints) < 400:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5])))
        )
    signed_fingerprints = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_local_df(
        spark, zip(signed_fingerprints), {"fingerprint": "bigint"}
    )
    components_df = connected_components(
        simhash.build_fingerprint_edges(fingerprints_df, 4, max_bucket)
    )
    assert values(components_df, "node", "root") == sorted(
        pair
        for pair in reference_component_roots(signed_fingerprints).items()
        if pair[0] != pair[1]
    )


def test_connected_components_merges_chain_and_star_graphs_across_small_blocks(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7, 7),
        (2000, 2000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, {"node": "bigint", "parent": "bigint"}),
        block_edges=8,
    )
    expected_star = [(node, 500) for node in (*range(501, 600), 900)]
    assert (
        values(components_df, "node", "root")
        == [(node, 0) for node in range(1, 100)] + expected_star
    )


def test_edge_case_rows_match_brute_force(spark):
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows()), "fingerprint", "component_id"
        )
    )
    assert values(
        result_df, "doc_id", "printf('%016x', fingerprint)", "component_id"
    ) == reference_groups(edge_case_rows())


def test_deduplication_keeps_exactly_one_row_per_group(unbroadcast):
    docs_df = with_conflicting_columns(
        create_documents_df(unbroadcast, edge_case_rows())
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert count_text_shuffles(deduplicated_df) == 1
    assert values(deduplicated_df, "doc_id") == [None, 10, 60, 63, 63, 65, 66, 70]
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert values(result_df, *result_df.columns) == reference_groups(rows)
