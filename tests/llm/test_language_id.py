"""Tests for language identification: the forward algorithm against brute force, and held-out accuracy."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from closebook.llm import language_id, queries
from closebook.llm.language_id import (
    LanguageIdModel,
    fit_language_id_model,
    identify_languages,
)
from closebook.llm.lattice import Lattice, build_suffix_trie
from closebook.llm.vocabularies import read_pieces, get_tokenizer_path
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabca"]
# Two of these synthetic languages share an alphabet, so only multi-character pieces distinguish them.
SYLLABLES = {
    "up": ["ab", "cd", "ef"],
    "down": ["ba", "dc", "fe"],
    "ru": ["да", "не", "то"],
}
VOCABULARY = [
    syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    words = [b"abcabca", b"a", b"aaaa", b"cb", b"cabcabc"]
    frequencies = np.array([2, 1, 3, 1, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2)
    lattice = Lattice(
        pa.array(words),
        pd.Index(build_suffix_trie(PIECES)[0]),
        build_suffix_trie(PIECES)[1],
    )
    likelihoods = np.array(
        [
            [
                sum(p[piece_ids].prod() for piece_ids in enumerate_segmentations(word))
                for word in words
            ]
            for p in probabilities
        ]
    )
    np.testing.assert_allclose(
        np.exp(lattice.log_likelihoods(np.log(probabilities))), likelihoods
    )
    expected = np.zeros(len(PIECES))
    for word, frequency, likelihood in zip(words, frequencies, likelihoods[0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected,
                piece_ids,
                frequency * probabilities[0, piece_ids].prod() / likelihood,
            )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities[0]), frequencies), expected
    )


def test_long_texts_without_spaces_match_reference_forward_pass():
    pieces = sorted(
        set(
            filter(None, read_pieces(get_tokenizer_path("byte_bpe_multi_50k.tiktoken")))
        )
    )
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces)), size=1))
    model = LanguageIdModel(["any"], np.zeros(1), log_probs, *build_suffix_trie(pieces))
    log_prob_by_piece = dict(zip(pieces, log_probs[0]))
    max_piece_length = max(map(len, pieces))

    def reference_forward(text: bytes) -> float:
        alpha = [0.0]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - max_piece_length, 0), end)
                if text[start:end] in log_prob_by_piece
            )
            alpha.append(
                np.logaddexp.reduce(
                    [
                        alpha[start] + log_prob_by_piece[text[start:end]]
                        for start in starts
                    ]
                )
            )
        return alpha[-1]

    chinese_text = "".join(Random(0).choices("我们是一个的时候", k=1700))
    words = [
        "short",
        generate_prose(1, 900).replace(" ", ""),
        chinese_text,
        "é",
        "ha" * 900,
    ]
    segments, word_indices = language_id._split_into_segments(pa.array(words), model)
    segment_scores = [
        lattice.log_likelihoods(log_probs)[0]
        for _, lattice in language_id._build_lattices(segments, model)
    ]
    assert len(segments) > 20
    expected = [reference_forward(f" {word}".encode()) for word in words]
    np.testing.assert_allclose(
        np.bincount(word_indices, np.concatenate(segment_scores)), expected, rtol=1e-10
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 60, SYLLABLES[lang]), lang)
        for n in range(8)
        for lang in SYLLABLES
    ]
    rows += [
        (50, generate_prose(1, 900, SYLLABLES["up"]), None),
        (51, None, "up"),
        (52, "123", "digits"),
    ]
    return fit_language_id_model(
        with_conflicting_columns(create_documents_df(spark, rows, "lang"), "word"),
        VOCABULARY,
    )


def test_predicts_expected_language_for_edge_cases(spark, model):
    up_text, down_text = (
        generate_prose(99, 40, SYLLABLES[lang]) for lang in ("up", "down")
    )
    cases = [
        *((text, "und") for text in (None, "", " \n", "12 + 3 € 😀 ½")),
        *(
            (text, "up")
            for text in (
                up_text,
                up_text,
                up_text.upper(),
                "abcd" * 500_000,
                f"{down_text} " * 500 + f"{up_text} " * 700,
            )
        ),
        (down_text, "down"),
        ("ДАНЕ, 42!", "ru"),
    ]
    docs_df = create_documents_df(spark, [(None, *case) for case in cases], "lang")
    result_df = identify_languages(
        with_conflicting_columns(docs_df, "score", "lang_pred"), model
    )
    rows = values(result_df, "lang", "lang_pred", "score")
    assert (
        [row[0] for row in rows]
        == [row[1] for row in rows]
        == sorted(lang for _, lang in cases)
    )
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1 for lang, _, score in rows
    )
    assert model.languages == ["down", "ru", "up"] and preserves_conflicting_columns(
        result_df
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "abab", "zz"), (2, "abab", "aa")], "lang")
    result_df = identify_languages(
        docs_df, fit_language_id_model(docs_df, VOCABULARY, iterations=1)
    )
    assert values(result_df, "lang_pred", "score") == 2 * [("aa", 0.5)]
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_id_model(docs_df, VOCABULARY, max_languages=1)


def test_handles_empty_input(spark, model):
    empty_df = create_documents_df(spark, [], "lang")
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(
        create_documents_df(spark, [(1, "abc")]),
        fit_language_id_model(empty_df, VOCABULARY),
    )
    assert values(result_df, "lang_pred", "score") == [("und", 0)]


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result_df = queries.document_languages(spark, sample_dir).join(docs_df, "doc_id")
    rows = values(result_df, "doc_id", "held_out", "lang = lang_pred")
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 4 == 2) for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) >= 0.98
