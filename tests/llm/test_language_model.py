"""Tests that the language model has exact counts and normalized probabilities, and learns from context."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from closebook.llm.language_model import (
    fit_language_model,
    load_language_model,
    save_language_model,
    score_texts,
)
from closebook.llm.maximum_entropy import FactoredSoftmax, hash_features
from closebook.llm.queries import text_likelihoods
from closebook.llm.words import tokenize_texts
from tests.builders import values
from tests.llm.plain import split_words
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "The\tthe THE É é"),
    (4, "The\tthe THE É é"),
    (None, " ka lo "),
]


def reference_tokens(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_words(text)), None]


def reference_base_score(text: str | None, counts: Counter, total_tokens: int) -> tuple:
    tokens = reference_tokens(text)
    score = sum(
        log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def generate_agreement_text(seed: int, agrees: bool = True) -> str:
    """Generate four-word phrases with random middle words. If ``agrees``, the first word determines the fourth."""
    rng = Random(seed)
    phrases = [
        (rng.randrange(6), *rng.choices(range(30), k=2), rng.randrange(6))
        for _ in range(40)
    ]
    return " ".join(
        f"open{a} any{b} some{c} close{a if agrees else d}" for a, b, c, d in phrases
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, f"{generate_agreement_text(n)} {generate_prose(n, 10)}") for n in range(400)
    ]
    return fit_language_model(
        create_documents_df(spark, texts), listed_words=300, hash_bits=14, epochs=2
    )


@pytest.mark.parametrize("listed_words", [0, 5, 10_000])
def test_counts_are_exact_for_any_broadcast_vocabulary_size(unbroadcast, listed_words):
    train_rows = [
        *EDGE_CASE_TEXTS,
        *((n, generate_prose(n, 60)) for n in range(10, 30)),
    ]
    eval_rows = [*train_rows, (50, "never seen"), (51, generate_prose(51, 300_000))]
    fitted_model = fit_language_model(
        create_documents_df(unbroadcast, train_rows),
        listed_words=listed_words,
        hash_bits=8,
        rounds=1,
    )
    result_df = score_texts(
        with_conflicting_columns(
            create_documents_df(unbroadcast, eval_rows), "score", "word", "sums"
        ),
        fitted_model,
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokens(text)
    )
    rows = values(
        result_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score < 0 AND score > -20 * n_tokens",
    )
    assert rows == [
        (doc_id, *reference_base_score(text, counts, counts.total()), True)
        for doc_id, text in sort_rows(eval_rows)
    ]


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_split(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in reference_tokens(text)
    )
    total_tokens = counts.total()
    result_df = text_likelihoods(spark, sample_dir)
    assert values(
        result_df,
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ) == [
        (
            doc_id,
            held_out[doc_id],
            total_tokens,
            *reference_base_score(text, counts, total_tokens),
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        values(result_df.filter("held_out"), "sum(score - base_score) / sum(n_tokens)")[
            0
        ]
        > 0.05
    )


def test_skip_gram_feature_learns_agreement_across_two_words(spark, model):
    eval_rows = [
        (2 * n + agrees, generate_agreement_text(1000 + n, agrees))
        for n in range(10)
        for agrees in (False, True)
    ]
    scores = [
        score
        for _, score in values(
            score_texts(create_documents_df(spark, eval_rows), model), "doc_id", "score"
        )
    ]
    assert all(
        agreement_score > random_score + 20
        for random_score, agreement_score in zip(scores[::2], scores[1::2])
    )


def test_next_token_probabilities_sum_to_one_and_score_follows_chain_rule(spark, model):
    counts = dict(model.counts.collect())
    oov_words = [f"unseen{n}" for n in range(3000)]
    oov_word_by_output_id = dict(
        zip(model.lexicon.look_up(pa.array(oov_words))[1], oov_words)
    )
    vocabulary = [*counts, *oov_word_by_output_id.values()]
    output_ids = model.lexicon.look_up(pa.array(vocabulary))[1]
    within_class_probs = (
        np.array([counts.get(word, 0) + 1 for word in vocabulary])
        / model.masses[output_ids]
    )

    words = ["open2", "any7", vocabulary[-1], min(counts, key=counts.get), "close2"]
    expected = 0
    _, hashes, _ = model.lexicon.examples(tokenize_texts(pa.array([" ".join(words)])))
    for position, word in enumerate([*words, ""]):
        next_token_probs = within_class_probs * np.exp(
            model.softmax.log_probabilities(
                hashes[:, len(output_ids) * [position]], output_ids
            )
        )
        assert next_token_probs.sum() == pytest.approx(1, abs=1e-5)
        expected += log10(next_token_probs[vocabulary.index(word)])
    scored_df = score_texts(
        create_documents_df(
            spark, [(1, "something before"), (2, " ".join(words))]
        ).coalesce(1),
        model,
    )
    assert values(scored_df.filter("doc_id = 2"), "score") == [pytest.approx(expected)]


def test_saved_model_round_trips_across_sessions_and_is_not_overwritten(
    spark, model, tmp_path
):
    save_language_model(model, str(tmp_path))
    new_session = spark.newSession()
    texts = [
        *EDGE_CASE_TEXTS,
        (7, f"{generate_agreement_text(7)} {generate_prose(7, 10)} unseen"),
    ]
    scored_df = score_texts(
        create_documents_df(new_session, texts),
        load_language_model(new_session, str(tmp_path)),
    )
    expected = values(
        score_texts(create_documents_df(spark, texts), model), *scored_df.columns
    )
    assert values(scored_df, *scored_df.columns) == list(map(pytest.approx, expected))
    with pytest.raises(AnalysisException, match="already exists"):
        save_language_model(model, str(tmp_path))


def test_weight_update_direction_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    initial_model = FactoredSoftmax.untrained(rng.integers(1, 9, (4, 4)), hash_bits=10)
    initial_model.weights[:] = rng.normal(size=initial_model.weights.shape)
    hashes = hash_features(np.arange(5), np.array([0]))[:, 4:]
    output_ids = np.array([6])
    updated_model = replace(initial_model, weights=initial_model.weights.copy())
    updated_model.descend(
        hashes, output_ids, np.zeros(len(initial_model.weights), np.int64), rate=1
    )

    def estimate_partial_derivative(index: tuple) -> float:
        perturbation = np.zeros_like(initial_model.weights)
        perturbation[index] = 0.01
        plus_model, minus_model = (
            replace(initial_model, weights=initial_model.weights + delta)
            for delta in (perturbation, -perturbation)
        )
        return (
            plus_model.log_probabilities(hashes, output_ids)
            - minus_model.log_probabilities(hashes, output_ids)
        )[0] / 0.02

    step = updated_model.weights - initial_model.weights
    gradient = np.array(
        [estimate_partial_derivative(index) for index in zip(*np.nonzero(step))]
    )
    assert len(gradient) == 32
    assert step[step != 0] / np.linalg.norm(step) == pytest.approx(
        gradient / np.linalg.norm(gradient), abs=1e-3
    )


def test_empty_input_returns_no_rows_and_fits_uniform_model(spark, model):
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    scored_df = score_texts(
        create_documents_df(spark, [(1, "a b")]),
        fit_language_model(create_documents_df(spark, [])),
    )
    assert values(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0, pytest.approx(-3 * log10(64)))
    ]
