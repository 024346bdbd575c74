"""Check ranks, running aggregates and connected components against plain Python, with and without block splitting."""

from __future__ import annotations

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from closebook.operators import ordering
from closebook.operators.lineage import connected_components
from closebook.session import create_local_df
from tests.builders import values

_random = Random(3)
# Skewed data: one hot key holds most rows, about half of each group ties on one value, and one group key is null.
ROWS = [
    (
        _random.choice(["hot"] * 6 + ["cold", None]),
        n,
        _random.choice([0.0, _random.random()]),
    )
    for n in range(300)
]
ROWS.append(("single", 300, 2.0))


@pytest.fixture(params=["spark", "strained"])
def rows(request):
    return create_local_df(
        request.getfixturevalue(request.param),
        ROWS,
        {"team": "string", "id": "bigint", "value": "double"},
    )


def test_running_aggregates(rows):
    result_df = ordering.with_running(
        rows,
        ["team"],
        [F.desc("id")],
        place=ordering.running_sum(F.lit(1)),
        rare=ordering.running_min(F.expr("IF(id % 97 = 0, id, NULL)")),
    )
    expected = []
    for team, n, _ in ROWS:
        window_ids = [other for group, other, _ in ROWS if group == team and other >= n]
        expected.append(
            (
                n,
                len(window_ids),
                min((other for other in window_ids if other % 97 == 0), default=None),
            )
        )
    assert values(result_df, "id", "place", "rare") == expected


def test_ranks(rows):
    expected = []
    for team, n, value in ROWS:
        peers = [other for group, _, other in ROWS if group == team]
        expected.append(
            (
                n,
                sum(peer < value for peer in peers),
                sum(peer <= value for peer in peers),
            )
        )
    assert (
        values(
            ordering.with_ranks(rows, ["team"], "value"),
            "id",
            "value_below",
            "value_up_to",
        )
        == expected
    )


@pytest.mark.parametrize(("column", "index"), [("id", 1), ("value", 2)])
def test_medians(rows, column, index):
    expected = {
        team: median(row[index] for row in ROWS if row[0] == team)
        for team, _, _ in ROWS
    }
    assert dict(
        ordering.compute_exact_medians(rows, ["team"], column).collect()
    ) == pytest.approx(expected)


def test_new_ids_are_consecutive_and_above_existing_ids(rows):
    result_df = ordering.with_new_ids(
        rows.withColumnRenamed("id", "key"), "id", ["key"], taken=rows
    )
    assert values(result_df, "key", "id") == [(n, n + 301) for n in range(301)]


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = Random(4).sample(range(500), 500)
    star = range(1000, 1200)
    ring = range(2000, 2007)
    pairs = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star[:-1]),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    edges = create_local_df(
        spark,
        [(max(pair), min(pair)) for pair in pairs],
        {"node": "bigint", "lower": "bigint"},
    )
    expected = {
        node: min(component)
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }
    assert values(connected_components(edges), "node", "lower") == sorted(
        expected.items()
    )
