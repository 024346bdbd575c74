"""Dictionary-encode the words in a batch of texts as integers for vectorized processing with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel that terminates every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""


class Tokens(NamedTuple):
    """The dictionary-encoded tokens of a batch of texts, concatenated in order.

    Attributes:
        ids: Each token's index into ``spellings``.
        spellings: The distinct token strings.
        ends: For each text, the position of its ``END_TOKEN`` in ``ids``.
    """

    ids: np.ndarray
    spellings: pa.Array
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The position of each text's first token."""
        return np.concatenate([[0], self.ends[:-1] + 1])

    def grouped(self, positions: np.ndarray) -> pa.ListArray:
        """Return the tokens at the ascending ``positions``, grouped into one list per text."""
        return self.by_text(positions, self.spellings.take(self.ids[positions]))

    def by_text(self, positions: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group ``values`` into one list per text according to their ascending token ``positions``."""
        offsets = np.concatenate([[0], np.searchsorted(positions, self.ends, "right")])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split one or more non-null texts on ASCII whitespace and terminate each with ``END_TOKEN``."""
    # With a space appended, each text splits into its words, a trailing empty token and possibly a leading one.
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    end_id = encoded.dictionary.index(END_TOKEN).as_py()
    starts = token_lists.offsets.to_numpy()[:-1]
    ids = np.delete(ids, starts[ids[starts] == end_id])
    return Tokens(ids, encoded.dictionary, np.flatnonzero(ids == end_id))
