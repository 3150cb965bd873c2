"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np

#: How this vocabulary's texts are cut before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """The file ``name`` in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` JSON file.

    Strings of special tokens such as ``<|endoftext|>`` are ordinary text, or with
    ``special_tokens`` these tokens, as is that library's default.  The ids equal those of that
    library; merging by rank in ``tiktoken`` takes a fifth of the time.  The
    vocabulary travels with the object, so tasks need no access to the file.
    """

    def __init__(self, path: str, special_tokens: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special if special_tokens else {}
        # Bytes that are not printable are written as the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special}

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str | None, end: int, dtype: str = "<u4") -> np.ndarray:
        """The ids of a text, none if it is null, followed by ``end``."""
        return np.array([*self._encoding.encode(text or "", allowed_special="all"), end], dtype=dtype)
