"""Task-side helpers to encode text chunks with a byte-level BPE tokenizer, join their tokens and decode them.

Such a tokenizer never merges across a *word boundary*, a position where whitespace follows a non-whitespace character,
and it tokenizes the two sides independently. A *word*, the text between two boundaries, therefore has the same tokens
in any context. Token ids are packed into bytes, two bytes per id when the vocabulary is small enough.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from closebook.functions.text import WHITE_SPACE
from closebook.llm.batches import to_byte_strings, get_text_buffers

_WORD_PATTERN = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_IS_ASCII_SPACE = np.array(
    [byte < 128 and chr(byte) in WHITE_SPACE for byte in range(256)]
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE if not space.isascii()
]

# Pre-tokenization regex that a byte-level tokenizer applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Visible ASCII, Latin, Greek, Cyrillic and common punctuation, which all Unicode versions classify the same way.
_SAFE_CHAR_RANGES = "!-~\xa1-\u052f\u2010-\u2027"
_SAFE_WORD_PATTERN = f"^[ \n][{_SAFE_CHAR_RANGES}]{{1,200}}$"
_SAFE_TEXT_PATTERN = re.compile(f"[ \n{_SAFE_CHAR_RANGES}]{{0,1000}}")

_INITIAL_CONTEXT_SIZE = 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, the bytes of each token id (``spellings``), and its added tokens.

    ``merges_by_rank`` is true if always merging the adjacent pair that forms the lowest id gives the same tokens as the
    file's merge list. That holds if ids follow the merge order and every token encodes to itself.
    """

    definition: str
    spellings: pa.Array
    added_tokens: dict[str, int]
    merges_by_rank: bool

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ids to bytes and per-token start offsets, ending with the total length. Unknown ids have no bytes."""
        return get_text_buffers(
            self.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            )
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it defines a plain byte-level BPE tokenizer."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_specs = config["added_tokens"]
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    has_word_affixes = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    crosses_boundaries = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in added_specs
    )
    if not is_byte_level or alters_text or has_word_affixes or crosses_boundaries:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )

    added_tokens = {token["content"]: token["id"] for token in added_specs}
    token_to_id = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    # The file stores printable bytes as themselves and maps the rest, in order, to code points starting at U+0100.
    byte_decoder = dict(
        enumerate(
            (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
            256,
        )
    )
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )

    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    is_rank_ordered = not model.get("ignore_merges") and merge_ids == sorted(
        set(merge_ids)
    )
    return Vocabulary(
        definition,
        token_bytes,
        added_tokens,
        is_rank_ordered and all(len(tokenize(token)) == 1 for token in token_to_id),
    )


class Encoder:
    """Encodes texts to packed token ids and joins the ids of separately encoded chunks.

    The ``tokenizers`` library is the reference implementation. tiktoken is several times faster and is used as a fast
    path where the two cannot differ: short text with only safe characters and no added tokens.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.id_type = np.min_scalar_type(len(vocabulary.spellings) - 1)
        self._vocabulary = vocabulary

    def encode(self, text: str) -> bytes:
        """Encode a single text to packed token ids."""
        is_plain = _SAFE_TEXT_PATTERN.fullmatch(text) and not any(
            token in text for token in self._vocabulary.added_tokens
        )
        return self._ids(text, bool(is_plain)).tobytes()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text independently to packed token ids, tokenizing each distinct word only once."""
        data, offsets = get_text_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_byte_strings(data, boundaries).dictionary_encode()
        packed_ids, packed_offsets = get_text_buffers(
            self._encode_words(words.dictionary.cast(pa.large_string())).take(
                words.indices
            )
        )
        return to_byte_strings(
            packed_ids, packed_offsets[np.searchsorted(boundaries, offsets)]
        )

    def join(self, chunks: Sequence[bytes]) -> bytes:
        """Return the packed ids of a whole text, given those of its consecutive, independently encoded chunks."""
        id_size = self.id_type.itemsize
        packed_ids = b"".join(chunks)
        decoded, token_offsets = self._vocabulary.spell(
            np.frombuffer(packed_ids, self.id_type)
        )
        data, parts, cursor = decoded.tobytes(), [], 0
        for chunk_end in accumulate(len(chunk) // id_size for chunk in chunks[:-1]):
            if chunk_end > cursor:
                start, stop, replacement = self._repair(
                    packed_ids,
                    data,
                    token_offsets,
                    token_offsets.item(chunk_end),
                    token_offsets.item(cursor),
                )
                parts += [packed_ids[cursor * id_size : start * id_size], replacement]
                cursor = stop
        return b"".join([*parts, packed_ids[cursor * id_size :]])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        added_ids = set(self._vocabulary.added_tokens.values())
        token_bytes = self._vocabulary.spellings.to_pylist()
        ranks = {
            token: rank
            for rank, token in enumerate(token_bytes)
            if token and rank not in added_ids
        }
        return tiktoken.Encoding(
            "byte_bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _ids(self, text: str, is_plain: bool) -> np.ndarray:
        if is_plain and self._vocabulary.merges_by_rank:
            return np.array(self._by_rank.encode_ordinary(text), self.id_type)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.id_type
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word to packed token ids.

        Plain words start with whitespace, so concatenating them preserves their boundaries and one call encodes them all.
        """
        is_plain = pc.match_substring_regex(words, _SAFE_WORD_PATTERN)
        for token in self._vocabulary.added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        data, offsets = get_text_buffers(words.filter(is_plain))
        ids = self._ids(data.tobytes().decode(), is_plain=True)
        plain_ids = to_byte_strings(
            ids, np.searchsorted(self._vocabulary.spell(ids)[1], offsets) * ids.itemsize
        )
        fallback_ids = pa.array(
            map(self.encode, words.filter(pc.invert(is_plain)).to_pylist()),
            pa.large_binary(),
        )
        concat_order = np.argsort(
            is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([fallback_ids, plain_ids]).take(
            np.argsort(concat_order)
        )

    def _repair(
        self,
        packed_ids: bytes,
        data: bytes,
        token_offsets: np.ndarray,
        chunk_offset: int,
        min_offset: int,
    ) -> tuple[int, int, bytes]:
        """Re-encode a growing window around byte ``chunk_offset`` until the tokens at both ends match ``packed_ids``.

        Return the token range to replace and its replacement. Text before ``min_offset`` is already final.
        """
        id_size = self.id_type.itemsize
        context_size = _INITIAL_CONTEXT_SIZE
        while True:
            low = _find_char_start(data, max(chunk_offset - context_size, min_offset))
            high = _find_char_start(data, min(chunk_offset + context_size, len(data)))
            context_size *= 2
            words = _WORD_PATTERN.findall(data[low:high].decode())
            # A match inside a word could be coincidental, so shrink the window to its outermost word boundaries.
            if low > min_offset:
                low += len(words.pop(0).encode())
            if words and high < len(data):
                high -= len(words.pop().encode())
            if low < chunk_offset < high:
                replacement, (start, stop) = (
                    self.encode("".join(words)),
                    token_offsets.searchsorted((low, high)).tolist(),
                )
                left_matches = low == min_offset or packed_ids.startswith(
                    replacement[:id_size], start * id_size
                )
                right_matches = high == len(data) or packed_ids.endswith(
                    replacement[-id_size:], 0, stop * id_size
                )
                if left_matches and right_matches:
                    return start, stop, replacement


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and of the word boundaries at ASCII whitespace."""
    is_space = _IS_ASCII_SPACE.take(data)
    candidates = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~np.isin(
        data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_char_start(data: bytes, offset: int) -> int:
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset
