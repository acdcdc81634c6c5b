"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(path: str):
    """A function from a text to its ids (numpy, unsigned), for a byte-level BPE file.

    The file's vocabulary and merge order are run by tiktoken, which encodes about three
    times as fast as the library the file is written for and gives the same ids. It cannot
    split a run of a million white-space characters; that library encodes such texts.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
    # Such files write each byte as a printable character: itself where it has one, else
    # the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special
    }
    encoding = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @lru_cache(maxsize=1)
    def whole() -> Tokenizer:
        return Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern ran out of room to backtrack
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
