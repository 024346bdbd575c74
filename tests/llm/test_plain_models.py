"""Tests that the quality and language queries match word-by-word reference models trained and applied in Python."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from math import log
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from closebook.llm import queries
from closebook.llm.vocabularies import read_pieces, get_tokenizer_path
from tests.builders import values
from tests.llm.rows import create_documents_df, generate_prose

CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
# Synthetic languages with overlapping syllables, so short texts are ambiguous and their scores expose model differences.
SYLLABLES = {
    "aa": ["ka", "lo", "the", "é"],
    "bb": ["ka", "lo", "ren", "да"],
    "cc": ["lo", "the", "ren", "mi"],
}


def mix_hash(value: int) -> int:
    mixed = value * 0x9E3779B1 % 2**32
    return (mixed ^ mixed >> 15) * 0x85EBCA77 % 2**32 >> 3


def reference_term_vector(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    hashes = [
        mix_hash(sum(mix_hash(a << 8 | b) for a, b in pairwise(b" " + word.lower())))
        for word in words
    ]
    word_shapes = {
        word: sum(
            1 << n
            for n, char_class in enumerate(CHARACTER_CLASSES)
            if {*char_class.encode()} & {*word}
        )
        for word in set(words)
    }
    trigrams = list(zip(hashes, hashes[1:], hashes[2:]))
    num_repeated_trigrams = len(trigrams) - len(set(trigrams))
    feature_groups = {
        768: Counter(value % 768 for value in hashes),
        229: Counter(word_shapes[word] % 229 for word in words),
        24: Counter(min(len(word), 24) % 24 for word in words),
        3: Counter(
            {
                0: len(words) - num_repeated_trigrams,
                1: num_repeated_trigrams,
                2: sum(a == b for a, b in pairwise(hashes)),
            }
        ),
    }
    term_frequencies = [
        counts[term] / max(counts.total(), 1)
        for size, counts in feature_groups.items()
        for term in range(size)
    ]
    return np.sqrt(term_frequencies, dtype=np.float32)


def test_quality_scores_match_reference_svd_and_knn(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }
    term_vectors = {
        doc_id: reference_term_vector(text) for doc_id, text in texts.items()
    }
    train_ids = [
        doc_id
        for doc_id in texts
        if labels.get(doc_id) is not None and crc32(b"%d" % doc_id) % 5
    ]
    train_vectors = (
        np.array([np.rint(term_vectors[doc_id] * 255) for doc_id in train_ids], float)
        / 255
    )
    centre = train_vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        train_vectors - centre, full_matrices=False
    )
    basis = components[singular_values**2 > 1e-9][:48]

    def project(term_vector: np.ndarray) -> np.ndarray:
        projected = basis @ (term_vector - centre)
        return projected / np.linalg.norm(projected)

    def compute_knn_score(term_vector: np.ndarray) -> float:
        similarities = latent_vectors @ project(term_vector)
        is_neighbour = similarities >= sorted(similarities)[-15] - 1e-12
        return np.average(
            [labels[doc_id] for doc_id in train_ids],
            weights=is_neighbour * similarities.clip(0) ** 8,
        )

    latent_vectors = np.array([project(term_vector) for term_vector in train_vectors])
    expected = {
        doc_id: compute_knn_score(term_vector)
        for doc_id, term_vector in term_vectors.items()
    }
    assert any(0.01 < score < 0.99 for score in expected.values())
    actual = dict(values(queries.quality_scores(spark, small_dir), "doc_id", "score"))
    assert actual == pytest.approx(expected, abs=1e-6)


def reference_words(text: str | None) -> list[bytes]:
    matches = re.findall(r"[a-z\x80-\U0010ffff]+", (text or "").lower())
    return [f" {word}".encode() for word in matches if any(map(str.isalpha, word))]


def weighted_segmentations(
    word: bytes, probabilities: dict[bytes, float]
) -> list[tuple[list[bytes], float]]:
    """Return every segmentation of the word into vocabulary pieces, with its probability."""
    if not word:
        return [([], 1.0)]
    prefixes = (
        word[:end] for end in range(1, len(word) + 1) if word[:end] in probabilities
    )
    return [
        ([prefix, *rest], probabilities[prefix] * weight)
        for prefix in prefixes
        for rest, weight in weighted_segmentations(word[len(prefix) :], probabilities)
    ]


def reference_language_models(
    word_counts: dict[str, Counter], pieces: set[bytes]
) -> dict[str, dict[bytes, float]]:
    models = dict.fromkeys(word_counts, dict.fromkeys(pieces, 1 / len(pieces)))
    for _ in range(3):
        unsmoothed = {}
        for lang, counts in word_counts.items():
            expected_counts = Counter()
            for word, count in counts.items():
                segmentations = weighted_segmentations(word, models[lang])
                likelihood = sum(weight for _, weight in segmentations)
                for segmentation, weight in segmentations:
                    for piece in segmentation:
                        expected_counts[piece] += count * weight / likelihood
            unsmoothed[lang] = Counter(
                {
                    piece: piece_count / expected_counts.total()
                    for piece, piece_count in expected_counts.items()
                }
            )
        pooled = sum(unsmoothed.values(), Counter())
        background = {
            piece: 0.9 * pooled[piece] / len(unsmoothed) + 0.1 / len(pieces)
            for piece in pieces
        }
        models = {
            lang: {
                piece: 0.99 * unsmoothed[lang][piece] + 0.01 * background[piece]
                for piece in pieces
            }
            for lang in unsmoothed
        }
    return models


def test_language_predictions_match_model_trained_on_enumerated_segmentations(
    spark, tmp_path
):
    labelled = [
        (generate_prose(seed, 1 + seed % 3, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(20 * [*SYLLABLES])
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("12 + 3", "digits"),
        ("LO, ka!", None),
        ("lo", None),
        *2 * [labelled[0]],
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id, (text, lang) in enumerate(labelled + edge_cases)
    ]
    create_documents_df(spark, rows, "lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    word_counts = defaultdict(Counter)
    for doc_id, text, lang in rows:
        if lang and reference_words(text) and crc32(b"%d" % doc_id) % 4 != 2:
            word_counts[lang].update(reference_words(text))
    vocabulary = filter(
        None, read_pieces(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    models = reference_language_models(
        word_counts, {*vocabulary, *(bytes([byte]) for byte in range(256))}
    )

    def compute_log_joint(text: str, lang: str) -> float:
        likelihoods = (
            sum(weight for _, weight in weighted_segmentations(word, models[lang]))
            for word in reference_words(text)
        )
        return log(word_counts[lang].total()) + sum(map(log, likelihoods))

    def predict(text: str | None) -> tuple:
        if not reference_words(text):
            return "und", 0
        log_scores = np.array(
            [compute_log_joint(text, lang) for lang in sorted(models)]
        )
        return sorted(models)[log_scores.argmax()], pytest.approx(
            1 / np.exp(log_scores - log_scores.max()).sum(), abs=1e-4
        )

    actual = values(
        queries.document_languages(spark, str(tmp_path)), "doc_id", "lang_pred", "score"
    )
    assert actual == [(doc_id, *predict(text)) for doc_id, text, _ in rows]
    assert sum(0 < score < 0.99 for *_, score in actual) >= 3
