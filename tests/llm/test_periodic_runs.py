"""Tests that periodic run detection matches a brute-force search over every period."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from closebook.llm import synchronising
from closebook.llm.periodic_runs import find_runs
from closebook.llm.queries import summarize_runs
from tests.builders import values
from tests.llm.plain import (
    reference_collapse,
    reference_run_summary,
    reference_runs,
    split_words,
)
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.plans import explain_plan

# Synthetic, deliberately repetitive texts.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "go " * 11),
    (5, "\x0bgo\r\n" * 12),
    (5, "\x0bgo\r\n" * 12),
    (None, "one two " * 6 + "then " + "three four " * 6),
    (6, "Go go " * 3 + "go " * 6),
    (7, "é é 中 " * 7),
    (8, "start " + ("no " * 13 + "yes ") * 3 + "end"),
    (
        9,
        f"{generate_prose(1, 40)} {generate_prose(2, 300)} {generate_prose(2, 300)} {generate_prose(3, 9)}",
    ),
    (10, generate_prose(4, 500)),
]


def detect_run_tuples(symbols: list[int]) -> list[tuple]:
    runs = synchronising.find_maximal_runs(np.array([*symbols, -1]), len(symbols) // 2)
    return list(zip(runs.start.tolist(), runs.length.tolist(), runs.period.tolist()))


def generate_nested_repeats(rng: Random, depth: int) -> list[int]:
    """Generate a sequence of nested repeats that may be truncated mid-period."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ][:250]
    return (unit * 30)[: rng.randint(len(unit), len(unit) * rng.choice([2, 3, 4, 30]))][
        :900
    ]


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_nested_repeats_match_brute_force(depth):
    for seed in range(150):
        symbols = generate_nested_repeats(
            Random(seed), depth
        ) + generate_nested_repeats(Random(seed // 2), depth)
        assert detect_run_tuples(symbols) == reference_runs(symbols, 2)


def test_run_dense_sequences_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in (
        fibonacci,
        [n.bit_count() % 2 for n in range(2048)],
        Random(1).choices(range(2), k=3000),
    ):
        assert detect_run_tuples(symbols) == reference_runs(symbols, 2)


@pytest.mark.parametrize(
    ("unit", "slip"),
    [([0, 1], 1), ([0, 1, 2], 2), ([0, 0, 1, 0, 1], 3), (list(range(9)), 4)],
)
def test_phase_shifted_regions_yield_a_run_for_every_spanning_period(unit, slip):
    symbols = unit * 90 + unit[:slip] + unit * 70
    assert (
        detect_run_tuples(symbols) == reference_runs(symbols, 2)
        and len(detect_run_tuples(symbols)) > 69
    )


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        synchronising, "_mixed", lambda hashes: hashes % np.uint64(3) << np.uint64(40)
    )
    for seed in range(20):
        symbols = generate_nested_repeats(Random(seed), 3)
        assert detect_run_tuples(symbols) == reference_runs(symbols, 2)


def test_synchronising_positions_are_sparse_with_bounded_gaps():
    window_hashes = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    positions = synchronising.find_synchronising_positions(
        window_hashes, 64, synchronising.Runs(*np.zeros((3, 0), int))
    )
    assert (
        len(positions) < 2.2 * len(window_hashes) / 64
        and np.diff(positions).max() <= 64
    )


def test_edge_case_rows_match_brute_force(spark):
    result_df = find_runs(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "runs", "collapsed"
        )
    )
    assert preserves_conflicting_columns(result_df) and result_df.count() == len(
        EDGE_CASE_TEXTS
    )
    for row in result_df.collect():
        expected_runs = reference_runs(split_words(row.text), 12)
        assert ([tuple(run) for run in row.runs], row.collapsed) == (
            expected_runs,
            reference_collapse(split_words(row.text), expected_runs),
        )


def test_summary_reports_first_longest_run_on_ties(spark):
    summary_df = summarize_runs(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "start", "longest"
        )
    )
    expected = sort_rows(
        (doc_id, *reference_run_summary(split_words(text)))
        for doc_id, text in EDGE_CASE_TEXTS
    )
    assert values(summary_df, *summary_df.columns) == expected
    assert expected[0][:6] == (None, 2, 0, 12, 2, 6000)


def test_runs_do_not_cross_document_boundaries(spark):
    assert values(
        find_runs(create_documents_df(spark, 9 * [(1, "go " * 7)]).coalesce(1)),
        "size(runs)",
    ) == 9 * [0]


def test_long_text_is_searched_without_truncation(spark):
    unit = " ".join(f"w{number}" for number in range(150_000))
    (row,) = find_runs(
        create_documents_df(spark, [(1, f"first {unit} {unit} {'ha ' * 200_000}")])
    ).collect()
    assert [tuple(run) for run in row.runs] == [
        (1, 300_000, 150_000),
        (300_001, 200_000, 1),
    ]
    assert row.collapsed == f"first {unit} ha"


def test_summary_handles_empty_input_and_evaluates_udf_once_without_shuffle(
    spark, sample_dir
):
    assert summarize_runs(create_documents_df(spark, [])).isEmpty()
    plan_tree = explain_plan(
        summarize_runs(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ).split("\n\n")[0]
    assert "Exchange" not in plan_tree and plan_tree.count("ArrowEvalPython") == 1
