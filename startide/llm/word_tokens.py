"""Token ids of whole texts with a public vocabulary of lower-case words and word parts."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

KNOWN_IDS = 2_000_000  # ids of known words kept in a process
BLOCK = 1_000_000  # bytes of text split at once
END = "\x7f"  # stands for the end of a piece, which is part of the piece's last token
# Words of these letters and signs keep their form, but for case, and can be cut into pieces here.
SIMPLE = re.compile(r"[!-~À-ÿ]+")
PIECES = re.compile(r"('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder(dict):
    """Encodes texts word by word; the dictionary numbers the words seen so far.

    No token of this vocabulary reaches over white space, so a text's ids are its words' ids
    in a row, and each distinct word is encoded once.
    """

    def __init__(self, folder: str):
        super().__init__()
        path = os.path.join(folder, "word_bpe_49k.json")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path) as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, ranks = byte_letters(), {}
        self.is_end = np.zeros(len(vocabulary) + 1, bool)
        for token, number in vocabulary.items():
            if not token.startswith("<|") or token.endswith("</w>"):
                whole = token.removesuffix("</w>")
                self.is_end[number] = whole != token
                ranks[bytes(letters[c] for c in whole) + END.encode() * (whole != token)] = number
        # Ranks are ids, and lower ones join first, so a piece's last letter takes its end at once.
        self.fast = tiktoken.Encoding("word_bpe_49k", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])

    def learn(self, words: list[bytes]) -> None:
        """Encode new words: simple ones together, the others each by the vocabulary's own tokenizer."""
        simple, other = [], []
        for word in words:
            text = word.decode()
            (simple if SIMPLE.fullmatch(text) and "<|" not in text else other).append(text)
        pieces = [PIECES.findall(text.lower()) for text in simple]
        ids = self.fast.encode_to_numpy(END.join(chain.from_iterable(pieces)) + END * bool(simple), disallowed_special=())
        piece_ends = np.flatnonzero(self.is_end[ids]) + 1
        ends = piece_ends[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) - 1]
        self.ends.extend((ends + len(self.ids)).tolist())
        self.ids.extend(ids.tolist())
        for text in other:
            self.ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            self.ends.append(len(self.ids))
        self.update(zip(map(str.encode, chain(simple, other)), range(len(self), len(self) + len(words))))

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text, in order; texts are split in blocks of bounded size."""
        block, size = [], 0
        for text in texts.cast(pa.binary()):
            block.append(text.as_py())
            size += len(block[-1])
            if size >= BLOCK:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [text.split() for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        flat = list(chain.from_iterable(split))
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        self.learn(list(set(flat) - self.keys()))
        words = np.fromiter(map(self.__getitem__, flat), np.int64, len(flat))
        ends = np.array(self.ends)
        starts, sizes = ends[words], ends[words + 1] - ends[words]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.array(self.ids, "<u4")[np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])]
        return np.split(ids, after[np.cumsum(counts)[:-1]]) if texts else []


@lru_cache(maxsize=1)
def word_encoder(folder: str) -> WordEncoder:
    """The process's own encoder, so that a task loads the vocabulary once."""
    return WordEncoder(folder)
