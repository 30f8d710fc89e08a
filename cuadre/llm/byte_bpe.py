"""Byte-level BPE from a tokenizer's JSON file, encoded by a fast library with the same merges."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the byte-level alphabet splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _alphabet() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenizer_file(name: str, given: str | None = None) -> str:
    """The given path, or the file of that name in TOKENIZER_DIR. Every worker must be able to read it."""
    return given or os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(file: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """(encoder, bytes of each id) of a vocabulary whose ids follow the order of its merges."""
    with open(file, encoding="utf-8") as source:
        model = json.load(source)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    byte = _alphabet()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    by_id = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
    encoder = tiktoken.Encoding(os.path.basename(file), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return encoder, [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def encode(file: str, text: str, special: bool = False) -> np.ndarray:
    """The text's ids. ``special`` tells whether special tokens that the text spells out become their ids."""
    return load(file)[0].encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
