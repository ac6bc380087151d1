"""Token ids of whole texts for a byte-level tokenizer file."""

from __future__ import annotations

import json
import os
import re

import numpy as np

# How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Beyond these characters two libraries may hold different Unicode versions.
_RARE = re.compile("[^\x09-\x0d\x20-\x7e\xa0-ɏ]")


def byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    bytes stand for themselves, the others for characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class TokenIds:
    """Gives the ids that the ``tokenizers`` library gives for a byte-level BPE
    file, without special tokens around the text.

    Texts in common scripts go through ``tiktoken`` with the same vocabulary,
    which is several times as fast; all others, and those that contain a token
    added to the vocabulary, through ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import tiktoken
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_str(tokenizer_json)
        byte = byte_of()
        file = json.loads(tokenizer_json)
        self._added = [token["content"] for token in file.get("added_tokens") or []]
        ranks = {bytes(byte[c] for c in piece): n for piece, n in file["model"]["vocab"].items()}
        self._fast = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if _RARE.search(text) or any(token in text for token in self._added):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, "<u4")
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
