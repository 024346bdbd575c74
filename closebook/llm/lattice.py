"""Subword segmentation lattices, with the forward-backward algorithm vectorized over a batch of words."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from closebook.llm.batches import concat_ranges, find_run_starts, get_text_buffers


def build_suffix_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of the reversed pieces.

    Return each node's key (``256 * parent + byte``) and piece id (-1 if none). Node ids start at 0 and the root is -1.
    """
    nodes: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = -1
        for byte in reversed(piece):
            node = nodes.setdefault(node * 256 + byte, len(nodes))
        terminal_nodes.append(node)
    piece_ids = np.full(len(nodes), -1, np.int32)
    piece_ids[terminal_nodes] = np.arange(len(pieces))
    return np.fromiter(nodes, np.int64), piece_ids


def find_split_points(
    data: np.ndarray, trie_keys: pd.Index, piece_ids: np.ndarray
) -> np.ndarray:
    """Return the byte offsets that no piece spans. Every segmentation splits there, so the likelihood factorizes."""
    earliest_start = np.arange(len(data))
    ends = earliest_start + 1
    states = np.full(len(data), -1)
    for length in count(1):
        states = trie_keys.get_indexer(states * 256 + data[ends - length])
        match_ends = ends[(states >= 0) & (piece_ids[states] >= 0)]
        earliest_start[match_ends - 1] = match_ends - length
        is_active = (states >= 0) & (ends > length)
        ends, states = ends[is_active], states[is_active]
        if not len(ends):
            return np.flatnonzero(
                np.minimum.accumulate(earliest_start[::-1])[::-1]
                == np.arange(len(data))
            )


class Lattice:
    """A segmentation lattice with a node per byte offset in each word and an edge per matching piece.

    Nodes are ordered by offset first, so one array operation advances all words by a byte. Every single byte must be
    a piece, which guarantees that every node is reachable.
    """

    def __init__(
        self, words: pa.Array, trie_keys: pd.Index, piece_ids: np.ndarray
    ) -> None:
        data, offsets = get_text_buffers(words)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        layer_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._layers = np.concatenate([[0], np.cumsum(layer_sizes)])
        self._word_ends = self._layers[lengths] + np.argsort(longest_first)

        node_offset = np.repeat(np.arange(len(layer_sizes)), layer_sizes)
        node_word = concat_ranges(np.zeros_like(layer_sizes), layer_sizes)
        byte_position = offsets[longest_first][node_word] + node_offset
        edges = []
        nodes = np.arange(len(words), len(node_offset))
        states = np.full(len(nodes), -1)
        for length in count(1):
            states = trie_keys.get_indexer(
                states * 256 + data[byte_position[nodes] - length]
            )
            matching = np.flatnonzero(states >= 0)
            nodes, states = nodes[matching], states[matching]
            terminal = np.flatnonzero(piece_ids[states] >= 0)
            heads = nodes[terminal]
            edges.append(
                (
                    heads,
                    self._layers[node_offset[heads] - length] + node_word[heads],
                    piece_ids[states[terminal]],
                )
            )
            first_extendable = np.searchsorted(nodes, self._layers[length + 1])
            nodes = nodes[first_extendable:]
            states = states[first_extendable:]
            if not len(nodes):
                break
        heads, tails, pieces = map(np.concatenate, zip(*edges))
        by_head = np.argsort(heads, kind="stable")
        self._heads = heads[by_head]
        self._tails = tails[by_head]
        self._pieces = pieces[by_head]
        self._steps = list(
            pairwise(np.searchsorted(self._heads, self._layers[1:]).tolist())
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return marginal log-likelihoods of shape (models, words), given ``log_probs`` of shape (models, pieces)."""
        return self._forward(log_probs)[:, self._word_ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations under a single model."""
        alpha = self._forward(log_probs[None])[0]
        edge_counts = np.exp(
            alpha[self._tails] + log_probs[self._pieces] - alpha[self._heads]
        )
        node_counts = np.zeros(len(alpha))
        node_counts[self._word_ends] = word_counts
        for start, stop in reversed(self._steps):
            edge_counts[start:stop] *= node_counts[self._heads[start:stop]]
            node_counts[self._tails[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        alpha = np.zeros((len(log_probs), self._layers[-1]))
        for start, stop in self._steps:
            heads = self._heads[start:stop]
            path_scores = alpha.take(self._tails[start:stop], axis=1) + log_probs.take(
                self._pieces[start:stop], axis=1
            )
            alpha[:, heads[0] : heads[-1] + 1] = np.logaddexp.reduceat(
                path_scores, find_run_starts(heads), axis=1
            )
        return alpha
