"""Tests that source mixing meets its targets, samples without length bias and is independent of partitioning."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from closebook.llm import mixing, queries
from closebook.session import create_local_df
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    preserves_conflicting_columns,
    count_text_shuffles,
    with_conflicting_columns,
)

CYCLING_WEIGHTS = mixing.round_robin_weights((1, 2, 3))


def get_target_deviations(copies_df) -> list[tuple]:
    """Return each source's absolute deviation from its target and its maximum document size, both in words."""
    by_source = copies_df.selectExpr("*", "copies * size AS words").groupBy(
        "source", "target"
    )
    return values(
        by_source.agg({"words": "sum", "size": "max"}),
        "abs(`sum(words)` - target)",
        "`max(size)`",
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("B", 800), (None, 0), ("é", 80), ("b", 110)]
    sources_df = CYCLING_WEIGHTS(
        create_local_df(spark, sizes, {"source": "string", "source_size": "bigint"})
    )
    assert values(
        mixing.allocate_source_targets(sources_df, 1.0, 3), "source", "weight", "target"
    ) == [
        (None, 2, 0),
        ("B", 1, 400),
        ("a", 2, 30),
        ("b", 3, 330),
        ("é", 1, 240),
    ]
    assert values(
        mixing.allocate_source_targets(sources_df, 5.0, 3), "sum(target)"
    ) == [3000]


def test_deep_tree_with_skewed_source_meets_targets_regardless_of_partitioning(spark):
    rng = Random(3)
    rows = [
        (n, "w " * rng.randint(1, 60), rng.choice(["hot", "hot", "b", None]))
        for n in range(300)
    ]
    docs_df = create_documents_df(spark, rows, "source")
    plans = (
        mixing.plan_mix(input_df, CYCLING_WEIGHTS, fan_in=6)
        for input_df in (docs_df, docs_df.coalesce(1))
    )
    copies_df, coalesced_copies_df = map(mixing.copies_per_row, plans)
    assert values(copies_df, "doc_id", "copies") == values(
        coalesced_copies_df, "doc_id", "copies"
    )
    assert all(
        deviation <= max_size / 2 + 0.01
        for deviation, max_size in get_target_deviations(copies_df)
    )
    assert values(
        copies_df, "count(*)", "max(abs(copies - target / source_size)) < 1"
    ) == [(300, True)]


def test_sampling_rate_is_independent_of_document_length(spark):
    sizes = (3, 20, 150)
    docs_df = create_documents_df(
        spark, [(n, "w " * sizes[n % 3], "only") for n in range(6000)], "source"
    )
    plan = mixing.plan_mix(
        docs_df, mixing.fixed_weights({"only": 1.0}), share=0.3, fan_in=100
    )
    sampling_rates = values(
        mixing.copies_per_row(plan).groupBy("size").avg("copies"), "`avg(copies)`"
    )
    np.testing.assert_allclose(sampling_rates, [0.3, 0.3, 0.3], atol=0.03)


def test_source_with_outlier_document_meets_its_target(spark):
    docs_df = create_documents_df(
        spark,
        [(0, "w " * 100_000, "a"), *((n, "w " * 100, "a") for n in range(1, 1500))],
        "source",
    )
    ((deviation, _),) = get_target_deviations(
        mixing.copies_per_row(mixing.plan_mix(docs_df, CYCLING_WEIGHTS, share=0.5))
    )
    assert deviation <= 50


def test_edge_case_rows_are_replicated_according_to_plan(unbroadcast):
    rows = [
        (1, None, "a"),
        (2, "", "void"),
        (None, "x\ty\x0bz\xa0z", "a"),
        (3, "p", None),
        (3, "q r", None),
    ]
    rows += [(4, "unwanted", "c"), *2500 * [(5, "same row", "b")]]
    docs_df = with_conflicting_columns(
        create_documents_df(unbroadcast, rows, "source"), "copies", "target"
    )
    plan = mixing.plan_mix(
        docs_df,
        mixing.fixed_weights({"a": 1.0, "b": 1.0, None: 1.0, "void": 9.0}),
        share=0.5,
    )
    planned_counts = Counter(
        values(mixing.copies_per_row(plan), "doc_id", "size", "copies")
    )
    assert (
        abs(2 * planned_counts.pop((5, 2, 1)) - (5007 / 2 - 18)) <= 1
        and planned_counts.pop((5, 2, 0)) > 1000
    )
    assert set(planned_counts) == {
        (1, 0, 0),
        (2, 0, 0),
        (None, 3, 3),
        (3, 1, 3),
        (3, 2, 3),
        (4, 1, 0),
    }
    mixed_df = mixing.apply_mix(docs_df, plan)
    assert count_text_shuffles(mixed_df) == 1
    assert Counter(values(mixed_df, "text")) == {
        rows[2][1]: 3,
        "p": 3,
        "q r": 3,
        "same row": 1243,
    }
    assert mixed_df.columns == docs_df.columns and preserves_conflicting_columns(
        mixed_df
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [], "source")
    assert (
        mixing.apply_mix(docs_df, mixing.plan_mix(docs_df, CYCLING_WEIGHTS)).collect()
        == []
    )


def test_query_targets_sum_to_corpus_size(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    texts = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    sizes = [(doc_id, len(text.encode().split())) for doc_id, text in texts]
    assert values(result_df, "doc_id", "size") == sizes
    targets_df = result_df.select("source", "target").distinct()
    assert values(targets_df, "sum(target)") == [
        pytest.approx(sum(size for _, size in sizes))
    ]
    assert all(
        deviation <= max_size / 2
        for deviation, max_size in get_target_deviations(result_df)
    )
    assert result_df.filter("taken NOT IN (0, size, 2 * size, 3 * size)").isEmpty()


def reference_targets(sizes: Counter) -> dict:
    """Allocate capped targets one source at a time (water-filling), using exact fractions."""
    weights = {
        source: 1 + index % 3
        for index, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    remaining_budget = Fraction(sizes.total())
    for source in sorted(
        sizes, key=lambda source: Fraction(sizes[source], weights[source])
    ):
        remaining_weight = sum(
            weight
            for other_source, weight in weights.items()
            if other_source not in targets
        )
        targets[source] = min(
            3 * sizes[source], remaining_budget * weights[source] / remaining_weight
        )
        remaining_budget -= targets[source]
    return targets


def test_query_matches_reference_targets_and_rounds_copies_up_or_down(spark, tmp_path):
    rng = Random(8)
    sizes = Counter()
    sampled_words = Counter()
    sources = rng.choices(["web", "Wiki", "é", "books", None], [60, 25, 2, 4, 9], k=400)
    rows = [
        (n, "w " * rng.randint(0, 40) or None, source)
        for n, source in enumerate(sources)
    ]
    create_documents_df(spark, rows, "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes)
    result_df = queries.source_mix(spark, str(tmp_path))
    for row, (doc_id, text, source) in zip(
        sorted(result_df.collect()), rows, strict=True
    ):
        assert row[:4] == (
            doc_id,
            len((text or "").split()),
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert abs(row.taken - row.size * targets[source] / sizes[source]) < max(
            row.size, 1
        )
        sampled_words[source] += row.taken
    assert (
        all(abs(sampled_words[source] - targets[source]) <= 20 for source in sizes)
        and sampled_words["é"] == 3 * sizes["é"]
    )
