"""Pack documents into token sequences of a fixed length, in their stored order.

The tokens of consecutive documents form one line. Where it is cut is chosen by dynamic
programming: a cut between documents is free, one after a sentence costs a little, one inside a
sentence more, and every sequence costs its full length, so that padding is weighed against torn
texts. The best previous cut within reach is kept in a monotone queue, which makes the work
proportional to the number of possible cuts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sifter.llm.batches import annotate
from sifter.llm.bytepairs import IRREGULAR, PATTERN, BytePairs, PieceCache

SENTENCE_PENALTY = 2
WORD_PENALTY = 16
# Longest stretch without a possible cut; longer sentences may also be cut at this distance.
LONGEST_GAP = 64
# The quick encoder runs out of stack on runs of several hundred thousand white-space characters.
LONG_GAP = 10_000
GAP = re.compile(rf"\s{{{LONG_GAP}}}")
# Documents are collected until they hold this many tokens, then cut; it bounds a task's memory.
BLOCK_TOKENS = 1 << 20


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary_file: str):
        pairs = BytePairs(vocabulary_file)
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=pairs.token_bytes, special_tokens=pairs.special
        )
        self.special = list(pairs.special)
        self.spaced = pairs.flags(lambda token: token[:1] == b" ")
        self.closing = pairs.flags(lambda token: token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n"))
        self.pieces = PieceCache(self._each, self._spaced)
        self.vocabulary_file = vocabulary_file

    @cached_property
    def for_long_gaps(self) -> Tokenizer:
        return Tokenizer.from_file(self.vocabulary_file)

    def _ids(self, text: str) -> list[int]:
        if len(text) > LONG_GAP and GAP.search(text):
            return self.for_long_gaps.encode(text, add_special_tokens=False).ids
        return self.encoding.encode(text, allowed_special="all")

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(self._ids(t), "<u4").tobytes() for t in texts]

    def _spaced(self, text: str) -> list[bytes]:
        ids = np.array(self.encoding.encode_ordinary(text), "<u4")
        starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
        line = ids.tobytes()
        return [line[a:b] for a, b in zip(starts, [*starts[1:], len(line)], strict=True)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        odd = [bool(IRREGULAR.search(t)) or any(s in t for s in self.special) for t in texts]
        values = iter(self.pieces([t for t, o in zip(texts, odd) if not o]))
        return [self._each([t])[0] if o else b"".join(next(values)) for t, o in zip(texts, odd, strict=True)]


@lru_cache(maxsize=1)
def _encoder(vocabulary_file: str) -> Encoder:
    """Kept from task to task of one worker process, with its cache of words."""
    return Encoder(vocabulary_file)


def best_cuts(positions: Sequence[int], penalties: Sequence[float], length: int) -> list[int]:
    """Cuts among ``positions`` with the least sum of sequence lengths and penalties.

    ``positions`` rise from 0 to the end of the line in steps of at most ``length``. Returns the
    chosen positions, both ends included; neighbours are at most ``length`` apart.
    """
    back = [0] * len(positions)
    # Cuts that may still be the best start of a sequence, with their costs, both rising.
    queue, head = [(0.0, 0, 0)], 0
    for j in range(1, len(positions)):
        here = positions[j]
        while queue[head][1] < here - length:
            head += 1
        best, _, back[j] = queue[head]
        cost = best + length + penalties[j]
        while len(queue) > head and queue[-1][0] > cost:
            queue.pop()
        queue.append((cost, here, j))
    cuts, j = [positions[-1]], len(positions) - 1
    while j:
        j = back[j]
        cuts.append(positions[j])
    return cuts[::-1]


def possible_cuts(sentences: np.ndarray, ends: np.ndarray, gap: int) -> tuple[list[int], list[float]]:
    """Positions where the line may be cut, with their penalties.

    ``sentences`` and ``ends`` are the positions after sentences and documents.
    """
    at = np.union1d(np.r_[0, ends], sentences)
    room = np.diff(at)
    extra = (room - 1) // gap
    first = np.repeat(np.cumsum(extra) - extra, extra)
    inside = np.repeat(at[:-1], extra) + gap * (np.arange(extra.sum()) - first + 1)
    cuts = np.union1d(at, inside)
    penalties = np.full(len(cuts), float(WORD_PENALTY))
    penalties[np.searchsorted(cuts, sentences)] = SENTENCE_PENALTY
    penalties[np.searchsorted(cuts, np.r_[0, ends])] = 0
    return cuts.tolist(), penalties.tolist()


class Packer:
    """Collects documents and returns the pieces of whole blocks."""

    def __init__(self, vocabulary_file: str, length: int, end_id: int):
        self.encode, self.length = _encoder(vocabulary_file), length
        self.end = np.array([end_id], "<u4").tobytes()
        self.docs: list[bytes] = []
        self.held = 0
        self.next_id = TaskContext.get().partitionId() << 40

    def __call__(self, texts: list[str | None] | None):
        if texts is not None:
            new = [ids + self.end for ids in self.encode([t or "" for t in texts])]
            self.docs += new
            self.held += sum(map(len, new)) // 4
            if self.held < BLOCK_TOKENS:
                return None
        return self._pack()

    def _pack(self):
        lengths = np.array([len(d) // 4 for d in self.docs], np.int64)
        line = b"".join(self.docs)
        ids, ends = np.frombuffer(line, "<u4"), np.cumsum(lengths)
        sentences = np.flatnonzero(self.encode.closing[ids]) + 1
        cuts = np.array(best_cuts(*possible_cuts(sentences, ends, min(LONGEST_GAP, self.length)), self.length))
        stops = np.union1d(cuts, ends)
        stops = stops[stops > 0]
        starts = np.r_[0, stops[:-1]]
        doc = np.searchsorted(ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        columns = {
            "start": starts - (ends - lengths)[doc],
            "length": stops - starts,
            "ids": [line[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())],
            "doc_tokens": lengths[doc],
            "sequence_id": self.next_id + sequence,
            "offset": starts - cuts[sequence],
        }
        self.next_id += len(cuts) - 1
        self.docs, self.held = [], 0
        return doc, columns


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents, packed into sequences of at most ``length`` tokens.

    Every document is tokenized whole and closed with ``end_id``. One row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Each
    task packs the documents it reads, so nothing is shuffled and sequences follow the stored
    order; only the last sequence of a block can be mostly padding. A NULL or empty text is one
    closing token. Repeated rows are packed each; an empty table gives no pieces.
    """
    outputs = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return annotate(docs, {"doc_id": id_col}, text_col, outputs, lambda: Packer(vocabulary_file, length, end_id), True)
