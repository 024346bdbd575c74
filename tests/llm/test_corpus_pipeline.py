"""Tests that each corpus pipeline stage applies its transformation and preserves its input columns."""

from __future__ import annotations

from hashlib import sha256

import corpus_pipeline
from closebook.session import create_local_df, stage_as_parquet
from tests.builders import values
from tests.llm.rows import (
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BANNER = "subscribe to our made-up newsletter for more of these stories"


def small_corpus() -> list[tuple]:
    texts = {
        n: generate_prose(n, 100) + (f"\n{BANNER}" if n < 6 else "") for n in range(20)
    }
    # Synthetic texts, deliberately corrupted to be low quality.
    texts |= {
        n: generate_prose(n, 100).upper().replace(" ", "!! ") for n in range(20, 28)
    }
    texts |= {
        30: texts[10],
        31: texts[10].replace(" ", "  "),
        32: generate_prose(0, 100),
    }
    return [
        (n, text, None, "big" if n < 16 else None, len(text))
        for n, text in texts.items()
    ]


def write_corpus(spark, data_dir, rows) -> str:
    create_local_df(spark, rows, COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], int("!!" not in row[1])) for row in rows]
    create_local_df(
        spark, labels, {"doc_id": "bigint", "quality": "int"}
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, small_corpus())
    results = [
        with_conflicting_columns(
            create_local_df(spark, small_corpus(), COLUMNS), "score", "n_lines"
        )
    ]
    for name, apply_stage in corpus_pipeline.STAGES:
        results.append(
            stage_as_parquet(apply_stage(spark, results[-1], data_dir), name)
        )
    input_df, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        results
    )
    assert all(
        result.dtypes == input_df.dtypes and preserves_conflicting_columns(result)
        for result in results[:-1]
    )
    assert (
        values(filtered_df, "doc_id")
        == values(line_deduped_df, "doc_id")
        == [*range(20), 30, 31, 32]
    )
    assert values(line_deduped_df.filter(f"contains(text, '{BANNER}')"), "doc_id") == [
        5
    ]
    assert line_deduped_df.filter("n_chars <> length(text)").isEmpty()
    assert values(doc_deduped_df, "doc_id") == list(range(20))
    assert values(mixed_df.groupBy("source").count(), "source", "count") == [
        (None, 12),
        ("big", 8),
    ]
    digests = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in values(mixed_df, "doc_id", "text")
    ]
    assert values(encoded_df, "doc_id", "decoded_sha256") == digests


def test_all_stages_handle_null_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    rows = [
        5 * (None,),
        5 * (None,),
        (1, "", None, None, None),
        (2, "two words", None, None, None),
    ]
    docs_df = create_local_df(spark, rows, COLUMNS)
    results = [
        apply_stage(spark, docs_df, data_dir).collect()
        for _, apply_stage in corpus_pipeline.STAGES
    ]
    assert list(map(len, results)) == [4, 4, 2, 1, 4]


def test_long_document_is_not_truncated(spark, tmp_path):
    text = "\n".join(generate_prose(line_no, 50) for line_no in range(4000))
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(1, text, None, "books", len(text))])
    )
    assert values(encoded_df, "doc_id", "decoded_sha256") == [
        (1, sha256(text.encode()).hexdigest())
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
