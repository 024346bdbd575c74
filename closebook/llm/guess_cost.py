"""Password strength estimation: the guesses needed by an attacker who knows common patterns (Wheeler, 2016).

A value is segmented into spans: common passwords, dictionary words, dates, keyboard walks, repeats and brute force. Each
span costs log2 of the guesses its pattern requires, and dynamic programming finds the minimum-cost segmentation. No
pattern has a fixed length cap: words are limited only by the dictionary, walks continue while keys are adjacent, and
repeats may have any period.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from heapq import merge
from itertools import accumulate, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

import numpy as np

from closebook.llm.synchronising import find_maximal_runs

# Top entries of published leaked-password lists, most frequent first.
COMMON_PASSWORDS = (
    "123456",
    "password",
    "qwerty",
    "abc123",
    "iloveyou",
    "admin",
    "welcome",
    "monkey",
    "dragon",
    "letmein",
    "football",
    "sunshine",
    "princess",
    "master",
    "shadow",
    "baseball",
    "superman",
    "trustno1",
    "changeme",
)

# US keyboard rows, unshifted and shifted.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maps leetspeak digits and symbols back to letters.
_LEET_TABLE = str.maketrans("4@3!105$7", "aaeiiosst")

_YEAR = r"(?:19|20)[0-9]{2}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_DAY_MONTH_PATTERN = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
# Date formats, each with the number of dates it can represent.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(f"{_DAY_MONTH_PATTERN}[-./]?[0-9]{{2}}"), 2 * 366 * 100),
    (re.compile(f"{_DAY_MONTH_PATTERN}[-./]?{_YEAR}"), 2 * 366 * 200),
    (re.compile(f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}"), 366 * 200),
)

_PATTERN_CHOICE_BITS = 2.0


class Span(NamedTuple):
    """A substring range, the pattern it matches and its guess cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


def build_word_ranks(words: Sequence[str]) -> dict[str, int]:
    """Map each word to its guess rank: common passwords first, then ``words`` of three or more letters.

    Prefixes that are not words themselves get rank 0, which tells the matcher to keep scanning.
    """
    ranked_words = dict.fromkeys(
        [*COMMON_PASSWORDS, *(word.lower() for word in words if len(word) >= 3)]
    )
    prefixes = {
        word[:length]: 0 for word in ranked_words for length in range(1, len(word))
    }
    return prefixes | {word: rank for rank, word in enumerate(ranked_words, 1)}


def estimate_guess_cost(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[str]]:
    """Return the cost of ``value`` in bits and the ordered patterns of its cheapest segmentation, in O(n log n) time."""
    costs = [0.0] + [inf] * len(value)
    backpointers: list[Span | None] = [None] * len(costs)
    for span in find_candidate_spans(value, ranks):
        if costs[span.start] + span.bits < costs[span.end]:
            costs[span.end], backpointers[span.end] = (
                costs[span.start] + span.bits,
                span,
            )
    patterns, span = [], backpointers[-1]
    while span:
        patterns.append(span.pattern)
        span = backpointers[span.start]
    return costs[-1], [pattern for pattern, _ in groupby(reversed(patterns))]


def find_candidate_spans(value: str, ranks: Mapping[str, int]) -> Iterator[Span]:
    """Return all pattern matches ordered by start position, including one brute-force span per character."""
    bits_per_char = log2(_alphabet_size(value))
    brute_force_spans = (
        Span(start, start + 1, "brute_force", bits_per_char)
        for start in range(len(value))
    )
    return merge(
        brute_force_spans,
        _match_dictionary_words(value, ranks),
        _dates(value),
        _match_keyboard_walks(value),
        _match_repeats(value),
        key=lambda s: s.start,
    )


def _alphabet_size(value: str) -> int:
    chars = set(value)
    char_classes = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation + " ",
    )
    return max(
        sum(
            len(char_class)
            for char_class in char_classes
            if not chars.isdisjoint(char_class)
        )
        + 100 * (not value.isascii()),
        10,
    )


def _make_span(start: int, end: int, pattern: str, bits: float) -> Span:
    return Span(start, end, pattern, _PATTERN_CHOICE_BITS + bits)


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Span]:
    lowercased = value.translate(_LOWERCASE_TABLE)
    variants = dict.fromkeys((lowercased, lowercased.translate(_LEET_TABLE)))
    for start in range(len(value)):
        for variant in variants:
            for end in range(start + 1, len(value) + 1):
                rank = ranks.get(variant[start:end])
                if rank is None:
                    break
                if rank:
                    matched_text = value[start:end]
                    pattern = (
                        "common_password" if rank <= len(COMMON_PASSWORDS) else "word"
                    )
                    uppercase_bits = (
                        1
                        if matched_text.isupper()
                        else sum(map(str.isupper, matched_text))
                    )
                    leet_bits = sum(
                        normalized != original
                        for normalized, original in zip(
                            variant[start:end], lowercased[start:end]
                        )
                    )
                    yield _make_span(
                        start, end, pattern, log2(rank) + uppercase_bits + leet_bits
                    )


def _dates(value: str) -> Iterator[Span]:
    for digit in re.finditer("[0-9]", value):
        for regex, num_dates in _DATE_PATTERNS:
            if match := regex.match(value, digit.start()):
                yield _make_span(
                    *match.span(),
                    "date",
                    log2(num_dates * (1 if match[0].isdigit() else 3)),
                )


def _match_keyboard_walks(value: str) -> Iterator[Span]:
    """Yield each prefix and suffix of a keyboard walk that has four or more keys.

    The cost covers the first key, the length, and the position and direction of each turn.
    """
    directions = [_adjacent_key_offset(*keys) for keys in pairwise(value)]
    run_start = 0
    start_bits = log2(len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS))
    turn_bits = log2(2 * len(_ADJACENT_KEY_OFFSETS))
    cumulative_turns = [
        0,
        *accumulate(
            direction != next_direction
            for direction, next_direction in pairwise(directions)
        ),
    ]
    for is_walk, steps in groupby(directions, bool):
        run_end = run_start + len(list(steps)) + 1
        for start in range(run_start, run_end - 3 if is_walk else run_start):
            for end in range(start + 4 if start == run_start else run_end, run_end + 1):
                bits = (
                    start_bits
                    + turn_bits * (cumulative_turns[end - 2] - cumulative_turns[start])
                    + log2(end - start)
                )
                yield _make_span(start, end, "keyboard_walk", bits)
        run_start = run_end - 1


def _adjacent_key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    position = _KEY_POSITIONS.get(key)
    next_position = _KEY_POSITIONS.get(next_key)
    offset = (
        position
        and next_position
        and (next_position[0] - position[0], next_position[1] - position[1])
    )
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _match_repeats(value: str) -> list[Span]:
    """Return the longest span from each position that repeats the text one period earlier, if at least a period long."""
    runs = find_maximal_runs(np.array([*map(ord, value), -1]), len(value) // 2)
    return sorted(
        _make_span(start, run_end, "repeat", log2(period * (run_end - start)))
        for run_start, run_end, period in zip(*(column.tolist() for column in runs))
        for start in range(run_start + period, run_end - max(period, 2) + 1)
    )
