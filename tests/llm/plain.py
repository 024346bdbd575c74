"""Brute-force reference implementations of the trie and periodic run search, used to verify the operators."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_runs(words: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Find runs as (start, length, period), trying periods in ascending order so each span keeps its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], word_ids[:-period] != word_ids[period:], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            period_by_span.setdefault(
                (int(boundaries[index]), int(lengths[index])), period
            )
    return sorted(
        ((start, length, period) for (start, length), period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(
    words: Sequence[str], runs: Sequence[tuple[int, int, int]]
) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def reference_run_summary(words: Sequence[str]) -> tuple:
    runs = reference_runs(words, 12)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else 4 * (None,)
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        len(runs),
        *longest_stats,
        digest(serialized_runs),
        digest(reference_collapse(words, runs)),
    )


def reference_conversations(rows: Sequence[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) turns per conversation."""
    conversations = defaultdict(list)
    rows_with_id = (row for row in rows if row[0] is not None)
    sortable_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows_with_id
    ]
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    parents = {node[:-1] for node in conv_ids_by_node if node}
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        rows.append(
            (
                conv_ids[0],
                len(node),
                conv_ids_by_node[node[:-1]][0] if node else None,
                len(conv_ids),
                sum(len(other) == len(node) + 1 for other in subtree),
                sum(other not in parents for other in subtree),
                sum(
                    (len(conv_ids_by_node[other]) - 1) * len(other[-1][1].encode())
                    for other in subtree
                    if other
                ),
                digest(
                    ",".join(
                        str(conv_id)
                        for conv_id in conv_ids
                        if len(conversations[conv_id]) == len(node)
                    )
                ),
            )
        )
    return rows
