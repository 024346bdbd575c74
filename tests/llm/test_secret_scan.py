"""Tests for secret scanning and guess cost estimation. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import re
from hashlib import sha256
from math import log2
from random import Random
from string import ascii_letters, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.guess_cost import (
    find_candidate_spans,
    estimate_guess_cost,
    build_word_ranks,
)
from closebook.llm.secret_scan import BASE_KINDS, find_secrets, scan_secrets
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

WORDS = ["summer", "required", "horse", "staple", "the"]
RANKS = build_word_ranks(WORDS)
SECRET_PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
]
# Fragments of fake secrets, plus characters that would match ASCII letters under Unicode case folding.
FRAGMENTS = ["token", "API_KEY", "to\N{KELVIN SIGN}en", "ſecret", "=", " : ", '"', "😀"]
FRAGMENTS += ["AKIA", "ZZ99ZZ", "0123abcd" * 2]


def reference_base_spans(text: str) -> list[tuple]:
    spans = (
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [
        (BASE_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


@pytest.mark.parametrize(
    ("value", "patterns", "guesses"),
    [
        ("password", ["common_password"], 4 * 2),
        ("P4ssword", ["common_password"], 4 * 2 * 2 * 2),
        ("Summer2019", ["word", "date"], 4 * 20 * 2 * 4 * 200),
        ("zxcvbn", ["keyboard_walk"], 4 * 90 * 6 * 6),
        ("horsehorsehorse", ["word", "repeat"], 4 * 22 * 4 * 5 * 10),
        ("1987-03-29", ["date"], 4 * 366 * 200 * 3),
        ("k7Vp", ["brute_force"], 62**4),
        ("", [], 1),
    ],
)
def test_guess_cost_matches_hand_computed_values(value, patterns, guesses):
    assert estimate_guess_cost(value, RANKS) == (pytest.approx(log2(guesses)), patterns)


def random_value(length: int) -> str:
    return "".join(Random(length).choices(ascii_letters + digits, k=length))


@pytest.mark.parametrize("period", [24, 25, 200, 5000])
def test_repeating_a_block_adds_little_cost_for_any_period(period):
    bits, patterns = estimate_guess_cost(random_value(period) * 4, RANKS)
    assert patterns[-1] == "repeat" and bits < estimate_guess_cost(
        random_value(period), RANKS
    )[0] + 3 + log2(3 * period**2)


def test_words_and_keyboard_walks_have_no_length_limit():
    word = "donaudampfschifffahrtsgesellschaft"
    assert estimate_guess_cost(word, build_word_ranks([word]))[1] == ["word"]
    assert estimate_guess_cost("1234567890poiuytrewqasdfghjkl", RANKS)[1] == [
        "keyboard_walk"
    ]


def test_long_random_value_is_scored_without_truncation():
    _, (kind, start, end, bits, _) = find_secrets(
        f"token={random_value(100_000)}", RANKS, 32
    )
    assert (kind, end - start) == ("credential", 100_000) and bits == pytest.approx(
        100_000 * log2(62), rel=0.01
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(["the", "asdf", "1999", "aa", "Horse", "!", "0101"]), max_size=3
    ).map("".join)
)
def test_guess_cost_is_minimum_over_all_segmentations(value):
    spans = list(find_candidate_spans(value, RANKS))

    def enumerate_costs(start):
        costs = (
            span.bits + suffix_cost
            for span in spans
            if span.start == start
            for suffix_cost in enumerate_costs(span.end)
        )
        return [0] if start == len(value) else list(costs)

    assert estimate_guess_cost(value, RANKS)[0] == pytest.approx(
        min(enumerate_costs(0))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd: k#9!Vq$2zL.", [("credential", "k#9!Vq$2zL")]),
        ("postgres://app:x8!Rk%2Fq0w@db/main", [("credential", "x8!Rk%2Fq0w")]),
        ("My password is Summer2019, sorry", [("weak_password", "Summer2019")]),
        ("passphrase = 'zxcvbn'", [("weak_password", "zxcvbn")]),
        ("Token=Zk39dLq7", [("assign", "Token=Zk39dLq7"), ("credential", "Zk39dLq7")]),
        *(
            (f"pwd={value}", [("weak_password", value)])
            for value in ("11111111", "abababab", "83749201", "007")
        ),
        ("token: 512, and the password is 8 letters long: pwd=xxxxxxxx", []),
        ("password: required", [("assign", "password: required")]),
        (
            "pwd=******** pwd=${DB_PASS} pwd='<your password>' pwd = horse pwd=getenv('X')",
            [],
        ),
        ("The secret of the token ring: http://example.org:80/a@b", []),
    ],
)
def test_values_are_classified_by_guess_cost(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end, *_ in find_secrets(text, RANKS, 32)
    ] == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_pattern_matches_are_always_reported(text):
    assert [
        finding[:3]
        for finding in find_secrets(text, RANKS, 32)
        if finding[0] in BASE_KINDS
    ] == reference_base_spans(text)


def test_edge_case_rows_are_scanned_without_truncation(spark):
    cases = [
        (None, []),
        ("", []),
        ("😀 AKIA0123456789AB AKIA0123456789A", ["access:2:18"]),
        *2 * [("f" * 31 + " " + "f" * 32, ["hex:32:64"])],
        ("é " * 500_000 + "pwd=k#9!Vq$2zL", ["credential:1000004:1000014"]),
        ("pwd=" + "xy" * 10_000, ["weak_password:4:20004"]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text, _ in cases]), "secrets"
    )
    result_df = scan_secrets(docs_df, WORDS)
    assert values(
        result_df,
        "text",
        "transform(secrets, s -> concat_ws(':', s.kind, s.start, s.end))",
    ) == sort_rows(cases)
    assert (
        preserves_conflicting_columns(result_df)
        and scan_secrets(create_documents_df(spark, []), WORDS).collect() == []
    )


def test_query_matches_reference_regexes(spark, sample_dir):
    texts = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    result_rows = queries.secret_findings(spark, sample_dir).collect()
    for row in result_rows:
        spans = reference_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)
    assert len(result_rows) == len(texts) and any(
        "credential" in row.spans for row in result_rows
    )
