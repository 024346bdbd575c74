"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.session import create_local_df
from tests.plans import explain_plan

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vel",
    "or",
    "an",
    "the",
    "é",
    "qui",
    "do",
    "ber",
)
# Column names the operators use internally, added to inputs to check that name collisions are handled.
CONFLICTING_COLUMNS = (
    "_spare0",
    "_SPARE1",
    "key",
    "count",
    "row",
    "position",
    "line",
    "site",
    "size",
    "node",
    "a.b",
)


def generate_prose(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    columns = {
        "doc_id": "bigint",
        "text": "string",
        **dict.fromkeys(extra_columns, "string"),
    }
    return create_local_df(spark, rows, columns).repartition(3)


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns), F.lit("extra"))
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def count_text_shuffles(df: DataFrame) -> int:
    """Count the plan's hash-partitioning exchanges that shuffle text, as a column or in a deduplication buffer."""
    return len(
        re.findall(
            r"Exchange\nInput .*\b(?:text|valueSet)#.*\nArguments: hashpartitioning",
            explain_plan(df),
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``tests.builders.values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
