"""Double-array trie: a trie packed into two integer arrays (Aoe, 1989)."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Sequence

ROOT = 0
_FREE_SLOT = -1


class DoubleArrayTrie:
    """Trie over symbol sequences. State s transitions to ``t = base[s] + ids[symbol]`` if ``check[t] == s``.

    Attributes:
        ids: Dense id of each symbol. Ids are assigned in order of first appearance among siblings, which keeps sibling
            ids close together and easy to pack.
        states: All states in topological order, parents before children.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self.ids: dict[Hashable, int] = {}
        self.base = [0]
        self.check = [ROOT]
        self.states = [ROOT]
        self._first_free = 1
        stack = [(ROOT, 0, sequences)]
        while stack:
            state, depth, state_sequences = stack.pop()
            children: dict[int, list] = {}
            for sequence in state_sequences:
                if len(sequence) > depth:
                    children.setdefault(
                        self.ids.setdefault(sequence[depth], len(self.ids)), []
                    ).append(sequence)
            if children:
                self._place(state, children)
                stack += [
                    (self.base[state] + symbol_id, depth + 1, child_sequences)
                    for symbol_id, child_sequences in children.items()
                ]

    def walk(self, sequence: Sequence[Hashable]) -> list[int]:
        """Return the states from the root along ``sequence``. Raise ``KeyError`` if a transition is missing."""
        path = [ROOT]
        for symbol in sequence:
            child = self.base[path[-1]] + self.ids[symbol]
            if not ROOT < child < len(self.check) or self.check[child] != path[-1]:
                raise KeyError(symbol)
            path.append(child)
        return path

    def _place(self, state: int, symbol_ids: Collection[int]) -> None:
        """Assign ``state`` a base that puts all its children in free slots. The stride grows to limit probing."""
        check = self.check
        while self._first_free < len(check) and check[self._first_free] != _FREE_SLOT:
            self._first_free += 1
        base = min_base = self._first_free - min(symbol_ids)
        while any(
            base + symbol_id < len(check) and check[base + symbol_id] != _FREE_SLOT
            for symbol_id in symbol_ids
        ):
            base += 1 + (base - min_base) // 8
        extra_slots = base + max(symbol_ids) + 1 - len(check)
        check += [_FREE_SLOT] * extra_slots
        self.base += [0] * extra_slots
        self.base[state] = base
        for symbol_id in symbol_ids:
            check[base + symbol_id] = state
            self.states.append(base + symbol_id)
