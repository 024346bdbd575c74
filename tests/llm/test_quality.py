"""Tests that the quality classifier matches a reference k-NN vote and is accurate on held-out documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import queries
from closebook.llm.quality import (
    fit_quality,
    project_to_latent_space,
    score_quality,
    compute_term_weights,
)
from closebook.session import create_local_df
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.plans import explain_plan


def generate_document_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately corrupted when ``doc_id % 5`` is 0 or 1."""
    words = generate_prose(doc_id, 80).split()
    corrupted_variants = {
        0: [f"{word.upper()}!!" for word in words],
        1: [word for word in words[:4] for _ in range(20)],
    }
    return " ".join(corrupted_variants.get(doc_id % 5, words))


def labels(spark, rows):
    return create_local_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_document_text(n)) for n in range(60)]
    )
    return fit_quality(
        with_conflicting_columns(docs_df, "label", "quality"),
        labels(spark, [(n, int(n % 5 > 1)) for n in range(60)]),
    )


def test_classifies_unseen_documents_correctly(spark, model):
    scored_df = score_quality(
        create_documents_df(
            spark, [(n, generate_document_text(n)) for n in range(100, 140)]
        ),
        model,
    )
    assert values(scored_df, "doc_id", "predicted") == [
        (n, int(n % 5 > 1)) for n in range(100, 140)
    ]


def test_edge_case_scores_match_row_by_row_knn(spark, model):
    mixed_text = generate_document_text(2) + " " + generate_document_text(5)
    texts = [
        None,
        "",
        " \n",
        "a",
        "漢字 😀",
        "x" * 600_000,
        generate_prose(1, 100_000),
        mixed_text,
        mixed_text,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "score",
        "predicted",
    )
    scored_df = score_quality(docs_df, model, neighbours=25, sharpness=2)
    for text, score, predicted in values(scored_df, "text", "score", "predicted"):
        similarities = (
            model.vectors
            @ project_to_latent_space(
                compute_term_weights(pa.array([text or ""])), model.centre, model.basis
            )[0]
        )
        neighbour_indices = np.argsort(-similarities)[:25]
        expected = np.average(
            model.labels[neighbour_indices],
            weights=similarities[neighbour_indices].clip(0) ** 2,
        )
        assert score == pytest.approx(expected, abs=1e-8)
        assert predicted == (score >= 0.3)
    assert scored_df.count() == len(texts) and preserves_conflicting_columns(scored_df)


def test_training_sample_is_capped_and_skips_null_or_unmatched_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, None), (3, "c!"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark,
        [
            (1, 1),
            (1, 0),
            (2, 0),
            (3, 1),
            (4, None),
            (None, 1),
            *((n, 1) for n in range(10, 99)),
        ],
    )
    assert fit_quality(docs_df, labels_df, max_examples=3).labels.tolist() == [
        0.5,
        0,
        1,
    ]
    assert len(fit_quality(docs_df, labels_df, max_examples=2).labels) == 2


def test_tied_neighbours_all_vote_and_untrained_model_scores_one_half(spark):
    docs_df = create_documents_df(
        spark, [*((n, "the same text") for n in range(4)), (9, "OTHER!! WORDS!!")]
    )
    tied_model = fit_quality(
        docs_df, labels(spark, [(0, 0), (1, 0), (2, 0), (3, 1), (9, 1)])
    )
    assert values(score_quality(docs_df, tied_model, neighbours=1), "score") == [
        0.25,
        0.25,
        0.25,
        0.25,
        1,
    ]
    untrained_model = fit_quality(create_documents_df(spark, []), labels(spark, []))
    assert values(score_quality(docs_df, untrained_model), "score") == 5 * [0.5]
    assert score_quality(create_documents_df(spark, []), tied_model).collect() == []


def test_query_is_accurate_on_holdout_split_and_excludes_it_from_training(
    spark, sample_dir
):
    scored_df = queries.quality_scores(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    assert "Exchange" not in explain_plan(scored_df)
    rows = values(
        scored_df.join(labels_df, "doc_id"),
        "doc_id",
        "held_out",
        "quality",
        "predicted",
    )
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 5 == 0) for doc_id, held_out, *_ in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row[3] == label for row in rows if row[1] and row[2] == label])
            >= 0.9
        )
    assert len(queries.train_quality_model(spark, sample_dir).labels) == sum(
        not row[1] for row in rows
    )
