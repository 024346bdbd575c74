"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def read_pieces(path: str) -> list[bytes]:
    """Read the token byte strings from a rank file, where each line holds a base64-encoded token and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


def read_ranked_words(path: str) -> list[str]:
    """Read the whole words from a tokenizer file with an end-of-word suffix, ordered by id (most frequent first)."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    vocab = model["vocab"]
    words = (
        token.removesuffix(suffix)
        for token in sorted(vocab, key=vocab.get)
        if token.endswith(suffix)
    )
    return [word for word in words if word.isascii() and word.isalpha()]
