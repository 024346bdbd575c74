"""Tests that line deduplication matches a brute-force reference, regardless of batching and compaction."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from closebook.llm import queries
from closebook.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from closebook.llm.statements import DEDUPLICATED_LINES_SQL
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.plans import explain_plan


def brute_force(rows, min_chars, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


def test_line_normalization_and_threshold_boundaries(spark):
    rows = [
        (1, "Same\nsame\nÉmile\n😀😀😀\ntwice\nown"),
        (2, " \t\x0bSAME\r\x0c\némile\n😀😀😀\ntwice\ntwice"),
        (9, "same\nÉmile\n😀😀😀\nsAme"),
        (3, "same"),
        (4, "\xa0same\n"),
    ]
    result_df = dedup_lines(
        create_documents_df(spark, rows), min_chars=4, min_documents=3, batches=2
    )
    assert values(result_df, "doc_id", "text", "n_lines", "dropped_lines") == [
        (1, "Émile\n😀😀😀\ntwice\nown", 6, [0, 1]),
        (2, "émile\n😀😀😀\ntwice\ntwice", 5, [0]),
        (3, "", 1, [0]),
        (4, "\xa0same\n", 2, []),
        (9, rows[2][1], 4, []),
    ]


@pytest.mark.parametrize(("batches", "runs_per_level"), [(1, 3), (5, 2)])
def test_edge_cases_match_brute_force(spark, batches, runs_per_level):
    rng = Random(batches)
    line_pool = [f"line {n}" for n in range(90)] + ["", "ab"]
    rows = [
        (n - 10, "\n".join(["banner", *rng.choices(line_pool, k=6)])) for n in range(60)
    ]
    rows += [
        (70, None),
        (71, ""),
        (None, "banner\nline 1"),
        (None, "line 2"),
        *3 * [rows[5]],
        (5, "other\nbanner"),
    ]
    rows += [(2**63 - 1, "line 3"), (2**63 - 2, "line 3")]
    result_df = dedup_lines(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_lines", "dropped_lines"
        ),
        3,
        4,
        batches,
        runs_per_level,
    )
    assert values(
        result_df, "doc_id", "text", "n_lines", "size(dropped_lines)"
    ) == sort_rows(brute_force(rows, 3, 4))
    assert preserves_conflicting_columns(result_df)


def test_removes_all_copies_of_duplicate_line_from_long_document(spark):
    result_df = dedup_lines(
        create_documents_df(spark, [(1, "common\nx\n" * 100_000), (2, "common")]),
        3,
        2,
        batches=1,
    )
    assert values(result_df, "doc_id", "text") == [(1, "x\n" * 100_000), (2, "common")]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_compacts_full_levels_and_preserves_keeper_from_first_batch(spark):
    index, levels = LineIndex(buckets=2, runs_per_level=2), []
    for doc_id in (5, 9, 1, 7):
        index = index.add(
            hash_lines(
                create_documents_df(spark, [(doc_id, f"shared\nown {doc_id}")]), 1
            )
        )
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2]]
    assert values(index.runs[0].entries, "documents", "keeper") == [
        (1, 1),
        (1, 5),
        (1, 7),
        (1, 9),
        (4, 5),
    ]
    unseen_df = index.unseen(
        hash_lines(create_documents_df(spark, [(3, "own 9\nnew")]), 1)
    )
    assert "SortMergeJoin LeftAnti" in explain_plan(
        unseen_df
    ) and "Bucketed: true" in explain_plan(unseen_df)
    assert values(unseen_df, "position") == [1]
    assert not spark.catalog.listTables()


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))
    assert_same_rows(result_df, run_sql(DEDUPLICATED_LINES_SQL, sample_dir))
