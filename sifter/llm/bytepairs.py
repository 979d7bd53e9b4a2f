"""Byte-level byte-pair vocabularies read from a tokenizer's JSON file.

A text is split before each single space, which is always a token border, and the pieces, mostly
words, are looked up in a bounded cache per task; only new pieces are tokenized.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between two white-space characters, or before the end, belongs to a longer token.
IRREGULAR = re.compile(r"\s (?:\s|$)")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Tokens, merges and special strings of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids: dict[str, int] = data["model"]["vocab"]
        self._merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.alphabet = byte_alphabet()
        self.size = max([*self.ids.values(), *self.special.values()]) + 1

    @cached_property
    def token_bytes(self) -> dict[bytes, int]:
        return {bytes(map(self.alphabet.__getitem__, token)): i for token, i in self.ids.items()}

    def flags(self, test: Callable[[bytes], bool]) -> np.ndarray:
        """For each id, whether ``test`` holds for the bytes of its token."""
        out = np.zeros(self.size, bool)
        for token, i in self.token_bytes.items():
            out[i] = test(token)
        return out

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pair keys (left id * size + right id), with the rank and the new id of each."""
        left = np.array([self.ids[a] for a, _ in self._merges], np.int64)
        right = np.array([self.ids[b] for _, b in self._merges], np.int64)
        made = np.array([self.ids[a + b] for a, b in self._merges], np.int32)
        keys = left * self.size + right
        order = np.argsort(keys)
        return keys[order], order.astype(np.int32), made[order]

    @cached_property
    def byte_ids(self) -> np.ndarray:
        ids = np.zeros(256, np.int32)
        for c, b in self.alphabet.items():
            ids[b] = self.ids[c]
        return ids


class PieceCache:
    """Values of text pieces, computed for all new pieces of some texts at once.

    ``each`` takes a list of texts and returns the value of each; ``spaced`` takes one text of
    pieces that all begin with their only space, and returns the value of each piece. At most
    about ``limit`` pieces stay between calls; the first ones met are the frequent ones.
    """

    def __init__(self, each: Callable[[list[str]], list], spaced: Callable[[str], list], limit: int = 500_000):
        self.each, self.spaced, self.limit = each, spaced, limit
        self.known: dict[str, object] = {}

    def __call__(self, texts: list[str]) -> list[list]:
        """For each regular text, the values of its pieces in order."""
        known = self.known
        firsts, rests = [], []
        for text in texts:
            first, *rest = text.split(" ")
            firsts.append(first)
            rests.append(rest)
        new = set().union(*rests).difference(known)
        alone = [p for p in new if not p or p[0].isspace()]
        together = list(new.difference(alone))
        if together:
            known.update(zip(together, self.spaced(" " + " ".join(together)), strict=True))
        known.update(zip(alone, self.each([" " + p for p in alone]), strict=True))
        value = known.__getitem__
        out = [[head, *map(value, rest)] for head, rest in zip(self.each(firsts), rests, strict=True)]
        if len(known) > self.limit:
            for piece in new:
                del known[piece]
        return out


def pre_tokens(text: str) -> list[str]:
    return _PATTERN.findall(text)


_PATTERN = regex.compile(PATTERN)
