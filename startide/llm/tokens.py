"""Token ids of whole texts with a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256, "<|im_start|>": 50257, "<|im_end|>": 50258}  # the last two are not in the vocabulary
LONG = 500_000  # characters; the pattern runs out of stack in runs of white space of about twice that
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f]|<\|endoftext\|>|\Z)")


class Encoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL)
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) < LONG:
            return self._encode(text)
        # The pattern takes a run of white space as one piece, but for its last character before other text.
        done, at = [], 0
        for run in LONG_SPACE.finditer(text):
            done += self._encode(text[at:run.start()]), self.spaces.encode_to_numpy(run[0]).tobytes()
            at = run.end()
        return b"".join([*done, self._encode(text[at:])])

    def _encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special={"<|endoftext|>"}, disallowed_special=()).tobytes()

    def mark(self, name: str) -> bytes:
        """The id of a special token."""
        return SPECIAL[name].to_bytes(4, "little")


@lru_cache
def encoder(folder: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(folder)
