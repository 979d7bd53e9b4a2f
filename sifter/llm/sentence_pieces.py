"""Encode and decode texts with a SentencePiece model through a table of distinct words.

A space becomes a marker, and no piece of the vocabulary reaches over a marker that follows other
characters. A text can therefore be cut before each run of markers: every different marked word
is segmented once, and the ids of a text are those of its words, joined by position.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from sifter.llm.batches import annotate

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


# Every invalid byte of a decoded text becomes a character of its own.
codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Pieces:
    """A SentencePiece model whose pieces stay within marked words.

    The table keeps the ids of up to about ``limit`` words of at most ``longest`` characters; the
    first ones met are the frequent ones.
    """

    def __init__(self, model_file: str, limit: int = 500_000, longest: int = 100):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or self.model.decode(self.model.encode("  a ")) != "  a ":
            raise ValueError("pieces of this model reach over white space, or it changes white space")
        self.limit, self.longest = limit, longest
        self.known: dict[str, bytes] = {MARKER: self._bytes([self.model.piece_to_id(MARKER)])}
        self.spellings = [self._spelling(i, p) for i, p in enumerate(pieces)]

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, np.int32).tobytes()

    def _spelling(self, i: int, piece: str) -> bytes:
        if self.model.is_control(i):
            return b""
        if self.model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return (self.model.decode([i]) if self.model.is_unknown(i) else piece).encode()

    def encode(self, texts: list[str | None], end: bool) -> list[np.ndarray]:
        """Ids of each text, with the end id if ``end`` is set."""
        last = self._bytes([self.model.eos_id()] if end else [])
        words = [MARKED_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        # The model itself puts the first marker before a text.
        self.known.update(zip(new, map(self._bytes, self.model.encode([w[1:] for w in new], num_threads=1)), strict=True))
        rows = [np.frombuffer(b"".join([*map(self.known.__getitem__, row), last]), np.int32) for row in words]
        full = len(self.known) > self.limit
        for word in new:
            if full or len(word) > self.longest:
                del self.known[word]
        return rows

    def decode(self, ids: list[int] | None) -> str:
        data = b"".join(map(self.spellings.__getitem__, ids or ()))
        return data.decode("utf-8", "each_byte").removeprefix(MARKER).replace(MARKER, " ")


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> Pieces:
    """Kept from task to task of one worker process, with its table."""
    return Pieces(model_file)


def encode_texts(
    docs: DataFrame, model_file: str, keep: dict[str, str] | None = None, text_col: str = "text", end: bool = True
) -> DataFrame:
    """The columns of ``keep`` (output name to input column; ``doc_id`` by default) and ``ids``.

    ``ids`` are those of the whole text in the SentencePiece model ``model_file``, which every
    executor can open, followed by its end id if ``end`` is set. A NULL text is empty. One row per
    input row, repeated ones included.
    """

    def start():
        pieces = _pieces(model_file)
        return lambda texts: (None, {"ids": pieces.encode(texts, end)})

    return annotate(docs, keep or {"doc_id": "doc_id"}, text_col, "ids array<int>", start)


def decode_ids(encoded: DataFrame, model_file: str, keep: dict[str, str] | None = None, ids_col: str = "ids") -> DataFrame:
    """The columns of ``keep`` (``doc_id`` and ``ids`` by default) and the ``text`` of the ids.

    NULL and empty ids give an empty text; begin and end ids leave no trace in it.
    """

    def start():
        pieces = _pieces(model_file)
        return lambda rows: (None, {"text": list(map(pieces.decode, rows))})

    return annotate(encoded, keep or {"doc_id": "doc_id", "ids": "ids"}, ids_col, "text string", start)
