"""Find benchmark passages in training documents by winnowing.

Of the k-gram hashes inside each window of consecutive words only the smallest is kept, so two
texts that share a whole window always share its fingerprint. Fingerprints of the documents are
joined with those of the test items, and every hit is extended to the windows around it, whose
words are then compared exactly.

The test items are shared with all tasks in blocks of a bounded size; a larger benchmark only
means more blocks, each applied to all documents.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.llm.batches import annotate

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Characters of test items that one block may hold.
BLOCK_CHARS = 20_000_000

_SEPARATORS = {*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
_FOLD = bytes(0x20 if b in _SEPARATORS else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and characters beyond ASCII."""
    return (text or "").encode().lower().translate(_FOLD).split()


def gram_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` ids from each start on."""
    out = np.zeros(len(starts), np.uint64)
    for j in range(length):
        out = (out ^ ids[starts + j].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def window_fingerprints(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Smallest k-gram hash of each window of ``length`` ids."""
    k = min(GRAM_WORDS, length)
    out = gram_hashes(ids, starts, k)
    for j in range(1, length - k + 1):
        out = np.minimum(out, gram_hashes(ids, starts + j, k))
    return out


class TestItems:
    """Windows of the test items of one block, by length, fingerprint and words."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        for item, text in items:
            ids = np.fromiter(map(number, words(text)), np.uint32)
            length = min(WINDOW_WORDS, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                self.windows[length][ids[i : i + length].tobytes()].add(item)
        self.fingerprints = {}
        for length, windows in self.windows.items():
            ids = np.frombuffer(b"".join(windows), np.uint32)
            starts = np.arange(0, len(ids), length)
            self.fingerprints[length] = np.unique(window_fingerprints(ids, starts, length))

    def __call__(self, texts: list[str | None]):
        """Per text: number of words, merged spans of hit words, and the items found."""
        split = [words(t) for t in texts]
        sizes = [len(s) for s in split]
        known = self.vocabulary.get
        # A zero, which stands for all words outside the test items, parts the texts.
        ids = np.fromiter((i for s in split for i in (*map(known, s, repeat(0)), 0)), np.uint32)
        begins = np.cumsum([0, *(n + 1 for n in sizes)])
        gaps = np.flatnonzero(ids == 0)
        # Words from each position up to the next unknown one: a window must fit in there.
        room = np.repeat(gaps, np.diff(np.r_[-1, gaps])) - np.arange(len(ids))
        hits = np.zeros(len(ids) + 1, np.int32)
        found: dict[int, set[str]] = defaultdict(set)
        for length, fingerprints in self.fingerprints.items():
            starts = np.flatnonzero(room >= length)
            marks = window_fingerprints(ids, starts, length)
            at = np.minimum(np.searchsorted(fingerprints, marks), len(fingerprints) - 1)
            for start in starts[fingerprints[at] == marks].tolist():
                if items := self.windows[length].get(ids[start : start + length].tobytes()):
                    hits[start] += 1
                    hits[start + length] -= 1
                    found[int(np.searchsorted(begins, start, side="right")) - 1] |= items
        hit = np.r_[0, np.cumsum(hits) > 0, 0].astype(np.int8)
        edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for (a, b), doc in zip(edges.tolist(), (np.searchsorted(begins, edges[:, 0], side="right") - 1).tolist(), strict=True):
            spans[doc].append((a - int(begins[doc]), b - int(begins[doc])))
        return sizes, spans, [sorted(found.get(i, ())) for i in range(len(texts))]


_loaded: dict[str, TestItems] = {}


def _items(key: str, shared) -> TestItems:
    """The index of a block, built once per worker process."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TestItems(shared.value)
    return _loaded[key]


def _merged(spans: Column) -> Column:
    """Sorted, non-overlapping spans that cover the same words."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            last["end"] >= span["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    keep: dict[str, str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Shared passages of each document with the test items, one row per input row.

    Returns the columns of ``keep`` (output name to input column; ``doc_id`` by default),
    ``n_words``, ``spans`` (word positions inside any occurring window of ten item words, end
    exclusive) and ``items`` (ids of the items with such windows, sorted as strings). An item of
    fewer words is one window; one without words, or a NULL text, matches nothing. An item
    without an id counts under the empty id.
    """
    keep = keep or {"doc_id": "doc_id"}
    texts = items.where(F.col(item_text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")
    )
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, -(-total // block_chars))
    out = docs.select(F.struct(*[F.col(c).alias(n) for n, c in keep.items()]).alias("kept"), F.col(text_col).alias("text"))
    counts = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    for block in range(n_blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        key = uuid.uuid4().hex

        def start(key=key, shared=shared):
            def step(texts):
                sizes, spans, found = _items(key, shared)(texts)
                return None, {"n_words": sizes, "spans": spans, "items": found}

            return step

        more = block + 1 < n_blocks
        earlier = {} if block == 0 else {"before_spans": "all_spans", "before_items": "all_items"}
        out = annotate(out, {"kept": "kept"} | ({"text": "text"} if more else {}) | earlier, "text", counts, start)
        if block:
            out = out.withColumns({
                "spans": F.concat("before_spans", "spans"), "items": F.concat("before_items", "items")
            })
        if more:
            out = out.select("kept", "text", F.col("spans").alias("all_spans"), F.col("items").alias("all_items"))
    if n_blocks > 1:
        out = out.withColumns({"spans": _merged(F.col("spans")), "items": F.array_sort(F.array_distinct("items"))})
    return out.select("kept.*", "n_words", "spans", "items")
