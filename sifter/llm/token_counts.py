"""Token counts of documents by rank-synchronous merging of byte-pair symbols.

Many words are merged at the same time: they lie one after the other in one numpy array of
symbols, and in each step every word merges all occurrences of its own lowest-ranked pair. What
is left when no pair can be merged are the tokens. A very long word needs thousands of steps, so its
pairs are kept by rank and each step touches only those it merges.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from sifter.llm.batches import annotate
from sifter.llm.bytepairs import IRREGULAR, BytePairs, PieceCache, pre_tokens

NO_RANK = np.iinfo(np.int32).max


def merged_lengths(words: list[bytes], pairs: BytePairs) -> np.ndarray:
    """Number of tokens of each non-empty word."""
    keys, ranks, made = pairs.merges
    counts = np.array([len(w) for w in words], np.int64)
    symbols = pairs.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), counts)
    while len(symbols):
        pair = symbols[:-1].astype(np.int64) * pairs.size + symbols[1:]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        found = (keys[at] == pair) & (owner[:-1] == owner[1:])
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[:-1][found] = ranks[at[found]]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lengths = np.diff(np.r_[first, len(symbols)])
        lowest = np.minimum.reduceat(rank, first)
        counts[owner[first]] = lengths
        merge = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NO_RANK))
        if len(merge):
            # In a run such as "aaaa" every second pair overlaps the one before it.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(merge) > 1], np.arange(len(merge)), 0))
            merge = merge[(np.arange(len(merge)) - run) % 2 == 0]
            symbols[merge] = made[at[merge]]
        stays = np.repeat(lowest != NO_RANK, lengths)
        stays[merge + 1] = False
        symbols, owner = symbols[stays], owner[stays]
    return counts


# Words of more bytes are merged one by one.
LONG_WORD = 500


def merged_length(word: bytes, pairs: BytePairs) -> int:
    """Number of tokens of one long word, in time that grows with its length alone."""
    keys, ranks, made = pairs.merges
    symbols = pairs.byte_ids[np.frombuffer(word, np.uint8)].astype(np.int64)
    n = len(symbols)
    after, before, alive = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
    waiting: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def found(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs starting at ``left`` that can be merged, and their places among the merges."""
        pair = symbols[left] * pairs.size + symbols[after[left]]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        known = keys[at] == pair
        return left[known], at[known]

    def add(left: np.ndarray) -> None:
        left, at = found(left)
        order = np.argsort(ranks[at], kind="stable")
        left, rank = left[order], ranks[at[order]]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        for same, r in zip(np.split(left, cuts), rank[np.r_[0, cuts]].tolist() if len(rank) else [], strict=False):
            if r not in waiting:
                waiting[r] = []
                heapq.heappush(queue, r)
            waiting[r].append(same)

    add(np.arange(n - 1))
    while queue:
        rank = heapq.heappop(queue)
        left = np.unique(np.concatenate(waiting.pop(rank)))
        left = left[alive[left]]
        left, at = found(left[after[left] < n])
        still = ranks[at] == rank
        left, at = left[still], at[still]
        if not len(left):
            continue
        # In a run such as "aaaa" every second pair overlaps the one before it.
        chained = np.r_[False, after[left[:-1]] == left[1:]]
        run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(left))))
        merge = (np.arange(len(left)) - run) % 2 == 0
        left, at = left[merge], at[merge]
        right = after[left]
        symbols[left], alive[right], after[left] = made[at], False, after[right]
        inner = after[left] < n
        before[after[left][inner]] = left[inner]
        starts = np.union1d(left[inner], before[left][before[left] >= 0])
        add(starts)
    return int(alive.sum())


class TokenCounter:
    """Counts the tokens of texts; special strings inside a text count as one token each."""

    def __init__(self, vocabulary_file: str):
        self.pairs = BytePairs(vocabulary_file)
        self.pieces = PieceCache(self._each, self._spaced)

    def _lengths(self, words: list[str]) -> list[int]:
        different = list(dict.fromkeys(words))
        encoded = {w: w.encode() for w in different}
        short = [w for w in different if len(encoded[w]) <= LONG_WORD]
        counts = dict(zip(short, merged_lengths([encoded[w] for w in short], self.pairs).tolist(), strict=True))
        for word in different if len(short) < len(different) else ():
            if word not in counts:
                counts[word] = merged_length(encoded[word], self.pairs)
        return list(map(counts.__getitem__, words))

    def _each(self, texts: list[str]) -> list[int]:
        words = [pre_tokens(t) for t in texts]
        lengths = iter(self._lengths([w for ws in words for w in ws]))
        return [sum(next(lengths) for _ in ws) for ws in words]

    def _spaced(self, text: str) -> list[int]:
        words = pre_tokens(text)
        starts = [i for i, w in enumerate(words) if w[0] == " "]
        return np.add.reduceat(self._lengths(words), starts).tolist()

    def __call__(self, texts: list[str | None]) -> list[int]:
        counts, regular, spans = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = [text or ""]
            for special in self.pairs.special:
                if special in parts[0] or len(parts) > 1:
                    cut = [p.split(special) for p in parts]
                    counts[i] += sum(len(c) - 1 for c in cut)
                    parts = [p for c in cut for p in c]
            for part in filter(None, parts):
                if IRREGULAR.search(part):
                    counts[i] += self._each([part])[0]
                else:
                    regular.append(part)
                    spans.append(i)
        for i, values in zip(spans, self.pieces(regular), strict=True):
            counts[i] += sum(values)
        return counts


@lru_cache(maxsize=1)
def _counter(vocabulary_file: str) -> TokenCounter:
    """Kept from task to task of one worker process, with its cache of words."""
    return TokenCounter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per input row.

    ``vocabulary_file`` is a byte-level byte-pair tokenizer in JSON form that every executor can
    open. A NULL text is empty and has no tokens; repeated rows are counted each.
    """

    def start():
        count = _counter(vocabulary_file)
        return lambda texts: (None, {"n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": count(texts)})

    return annotate(docs, {"doc_id": id_col}, text_col, "n_bytes bigint, n_tokens bigint", start)
