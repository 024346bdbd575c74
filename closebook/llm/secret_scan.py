"""Detect secrets in text using fixed regex patterns and the guess cost of values in credential contexts.

Matches of the base detectors (``assign``, ``access``, ``hex``) are always reported. Every value in a credential context
is then scored by guess cost, including values with symbols or spaces that the base detectors miss. A high-cost value is
reported as a ``credential``. A low-cost value is a ``weak_password`` if it follows common password patterns; plain
words, masked values and template placeholders are ignored. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.frames import map_text_batches
from closebook.llm.guess_cost import estimate_guess_cost, build_word_ranks

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential", "weak_password")

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Maps each kind to (regex, capture group to check, minimum length of that group).
_BASE_DETECTORS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, _IGNORE_CASE_FLAGS), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}

_PASSWORD_KEY_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd)"
_SECRET_KEY_PATTERN = rf"(?:{_PASSWORD_KEY_PATTERN}|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# Contexts in which credentials appear. Exactly one capture group participates in each match, and it holds the value.
_CONTEXT_PATTERNS = (
    rf"""{_SECRET_KEY_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"(?:{_PASSWORD_KEY_PATTERN} is:?|--{_SECRET_KEY_PATTERN}) +{_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"authorization: *(?:bearer|basic) +([A-Za-z0-9+/_.=~-]+)",
)
_CONTEXT_REGEX = re.compile("|".join(_CONTEXT_PATTERNS), _IGNORE_CASE_FLAGS)
_PLACEHOLDER_REGEX = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|<[\w -]+>?$|[A-Za-z_][\w.]*[(\[]$"
)
_MASKED_VALUE_REGEX = re.compile(r"([\W_xX])\1*")
_PASSWORD_ASSIGNMENT_REGEX = re.compile(
    rf"""{_PASSWORD_KEY_PATTERN}["']?[ \t]*[:=]""", _IGNORE_CASE_FLAGS
)
_WEAK_PASSWORD_PATTERNS = {"common_password", "date", "keyboard_walk", "repeat"}

# Any text with a finding matches this pattern, and Arrow filters out the rest many times faster than ``re`` could.
_PREFILTER_PATTERN = (
    "(?i:pass|pwd|secret|token|credential|key|authorization)|://|AKIA|[0-9a-f]{32}"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, bits: double, patterns: string>>"
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "bits": "double",
    "patterns": "string",
}

Finding = tuple[str, int, int, float | None, str | None]


def scan_secrets(
    docs: DataFrame, words: Sequence[str], min_bits: float = 32.0
) -> DataFrame:
    """Add a ``secrets`` column with all findings in ``text``, sorted by ``start`` and then by ``kind`` in ``KINDS`` order.

    Offsets are in code points, with ``end`` exclusive. A base detector finding spans the full match, and matches of the
    same kind do not overlap. A scored finding spans only the value and includes its guess cost in ``bits`` and its
    ``patterns``; it is a credential if the cost is at least ``min_bits``. ``words`` is a word list in descending order
    of frequency, and is broadcast.

    Null and empty texts have no findings. All rows are preserved, including duplicates, and empty input gives empty
    output. Values are scored without truncation. An existing ``secrets`` column is overwritten.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(build_word_ranks(words))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            findings: list[Sequence[Finding]] = [()] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ).tolist():
                findings[row] = find_secrets(
                    texts[row].as_py(), broadcast_ranks.value, min_bits
                )
            yield pa.array(findings, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "secrets", map_text_batches(docs.sparkSession, scan_batches, _SPANS_SCHEMA)
    )


def find_secrets(
    text: str, word_ranks: Mapping[str, int], min_bits: float
) -> list[Finding]:
    """Return the findings in one text, sorted by start offset and then by kind."""
    findings: list[Finding] = [
        (kind, *match.span(), None, None)
        for kind, (regex, group, min_length) in _BASE_DETECTORS.items()
        for match in regex.finditer(text)
        if len(match[group]) >= min_length
    ]
    for match in _CONTEXT_REGEX.finditer(text):
        value = match[match.lastindex]
        if _MASKED_VALUE_REGEX.fullmatch(value) or _PLACEHOLDER_REGEX.match(value):
            continue
        bits, patterns = estimate_guess_cost(value, word_ranks)
        digits_imply_password = "word" in patterns or _PASSWORD_ASSIGNMENT_REGEX.match(
            match[0]
        )
        is_password_like = not _WEAK_PASSWORD_PATTERNS.isdisjoint(patterns) or (
            digits_imply_password and any(map(str.isdigit, value))
        )
        if bits >= min_bits or is_password_like:
            kind = "credential" if bits >= min_bits else "weak_password"
            findings.append(
                (kind, *match.span(match.lastindex), bits, "+".join(patterns))
            )
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))
