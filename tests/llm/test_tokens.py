"""Tests that encoding with deduplicated chunks matches the tokenizers library and decoding restores the text."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import queries, tokens
from closebook.llm.byte_bpe import Encoder, read_vocabulary
from closebook.llm.chunking import chunk_texts
from closebook.llm.vocabularies import get_tokenizer_path
from closebook.session import create_local_df
from tests.builders import values
from tests.llm.rows import (
    create_documents_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = read_vocabulary(TOKENIZER_PATH)
ENCODER = Encoder(VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r\xa0\x1c\x85\N{EM SPACE}\N{ZERO WIDTH SPACE}\0'aé漢😀1.",
    *("'s", "ll", "the", "23", "!!", "<|endoftext|>", "<|", "|>"),
]


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def unpacked(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ENCODER.id_type).tolist()


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=150).map(
        "".join
    ),
    st.sets(st.integers(0, 200)),
)
def test_joined_chunks_match_library_for_any_chunk_boundaries(text, offsets):
    boundaries = sorted({0, len(text), *(offset % len(text) for offset in offsets)})
    encoded_chunks = ENCODER.encode_all(
        pa.array([text[start:stop] for start, stop in pairwise(boundaries)])
    )
    assert unpacked(ENCODER.join(encoded_chunks.to_pylist())) == library_ids(text)


@pytest.mark.parametrize("by_rank", [True, False])
def test_character_classes_match_library(by_rank):
    texts = [
        f"x a{char}s 1{char}2 .{char}! {char} {char}{char} y"
        for char in map(chr, range(0x3100))
    ]
    encoded = Encoder(replace(VOCABULARY, merges_by_rank=by_rank)).encode_all(
        pa.array(texts)
    )
    assert VOCABULARY.merges_by_rank and list(
        map(unpacked, encoded.to_pylist())
    ) == list(map(library_ids, texts))


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_prose(1, 900)
    texts = [
        passage,
        "",
        "a preface " + passage,
        generate_prose(2, 50) + passage + " the end",
    ]
    chunked_texts = list(chunk_texts(pa.array(texts), 128))
    assert [
        "".join(chunk.decode() for chunk in chunks) for chunks in chunked_texts
    ] == texts
    assert len(chunked_texts[0]) > 20 and set(chunked_texts[0][2:-1]) <= set(
        chunked_texts[2]
    ) & set(chunked_texts[3])
    assert chunked_texts == [next(chunk_texts(pa.array([text]), 128)) for text in texts]


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_edge_case_rows_match_library_even_with_saturated_filter(
    spark, max_filter_bytes
):
    passage = generate_prose(3, 300)
    unspaced_text = generate_prose(4, 3000).replace(" ", "")
    rows = [
        (n, f"{generate_prose(n, n)}<|endoftext|>{passage}{n}") for n in range(1, 12)
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, " \n "),
        (None, passage),
        (None, "漢字" * 900),
        *3 * [rows[0]],
        (1, "other"),
    ]
    rows += [
        (23, unspaced_text),
        (24, "x" + unspaced_text),
        (25, generate_prose(5, 60_000) + passage),
        (26, " " * 50_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "ids")
    decoded_df = tokens.decode(
        tokens.encode(docs_df, VOCABULARY, 64, max_filter_bytes), VOCABULARY
    )
    actual = values(decoded_df, "doc_id", "text", "ids", "shared_chunks")
    assert [row[:3] for row in actual] == sort_rows(
        (n, text or "", library_ids(text)) for n, text in rows
    )
    assert all(
        shared_chunks > 10 for _, text, _, shared_chunks in actual if passage in text
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        tokens.decode(
            tokens.encode(create_documents_df(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_library(spark):
    id_lists = [
        library_ids("😀")[:1],
        [50256, 15496],
        [99_999, 15496],
        [],
        *np.arange(90, 260).reshape(-1, 17).tolist(),
    ]
    invalid_rows = [(-1, None), (-2, [None, -5, 15496])]
    ids_df = create_local_df(
        spark, [*enumerate(id_lists), *invalid_rows], {"n": "int", "ids": "array<int>"}
    )
    expected = [
        "Hello",
        "",
        *(LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists),
    ]
    assert [
        text for _, text in values(tokens.decode(ids_df, VOCABULARY), "n", "text")
    ] == expected


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_library(spark, sample_dir):
    def compute_count_and_digests(text):
        ids = library_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = values(
        queries.token_round_trips(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in docs
    ]
