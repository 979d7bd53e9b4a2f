"""How text filters overlap when they run one after another.

A table-driven transducer reads the UTF-8 bytes of many texts in one pass. Its state after a byte
depends on that byte alone, so whole buffers move through the tables at once. It counts
characters, capitals and symbols and marks where words begin and end; the word spans go into a
hash table whose entries are compared with every word that meets them.

Documents with the same set of failed filters are alike for every order of the filters, so the
audit counts those sets once and derives all orders from the counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.batches import annotate
from sifter.llm.tables import stored

MEASURES = ("n_chars", "n_words", "n_distinct", "n_capitals", "n_symbols")
SYMBOLS = b"#$%&*|"

# Kinds of bytes: white space, word characters (other, capital, symbol), later bytes of a character.
GAP, OTHER, CAPITAL, SYMBOL, LATER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = GAP
KINDS[ord("A") : ord("Z") + 1] = CAPITAL
KINDS[list(SYMBOLS)] = SYMBOL
KINDS[0x80:0xC0] = LATER

# What the transducer reports when a byte of the second kind follows one of the first.
CHARACTER, BEGIN, END, IS_CAPITAL, IS_SYMBOL = (1 << i for i in range(5))
REPORTS = np.array(
    [
        (kind != LATER) * CHARACTER + (kind == CAPITAL) * IS_CAPITAL + (kind == SYMBOL) * IS_SYMBOL
        + (before == GAP != kind) * BEGIN + (before != GAP == kind) * END
        for before in range(5)
        for kind in range(5)
    ],
    np.uint8,
)

# Words of up to this many bytes are compared as two numbers.
SHORT = 16


def first_words(data: bytes, owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each word of ``data`` is the first of its kind in its text (``owner``)."""
    size = end - begin
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(SHORT), strides=(1,))
    low = lambda n: ~np.uint64(0) >> (64 - 8 * np.clip(n, 1, 8)).astype(np.uint64)
    head = eights[begin] & low(size)
    tail = np.where(size > 8, eights[np.minimum(begin + 8, len(data))] & low(size - 8), np.uint64(0))
    longer: dict[bytes, int] = {}
    for i in np.flatnonzero(size > SHORT).tolist():
        head[i], tail[i] = longer.setdefault(data[begin[i] : end[i]], len(longer)), 0
    bits = max(4, int(2 * len(begin)).bit_length())
    mixed = (head ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (owner * 64 + size).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    slot = ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    first, word = np.zeros(len(begin), bool), np.arange(len(begin))
    while len(word):
        free = table[slot] < 0
        # Of several words for one free slot the earliest is written last and stays.
        table[slot[free][::-1]] = word[free][::-1]
        held = table[slot]
        first[word[held == word]] = True
        same = (head[held] == head[word]) & (tail[held] == tail[word]) & (size[held] == size[word]) & (owner[held] == owner[word])
        word, slot = word[~same], (slot[~same] + 1) & (len(table) - 1)
    return first


def measure(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The counts of ``MEASURES`` for each text."""
    encoded = [(t or "").encode() for t in texts]
    data = b" ".join([*encoded, b""])
    bounds = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    reports = REPORTS[np.r_[np.uint8(GAP), kinds[:-1]] * np.uint8(5) + kinds]
    count = lambda flag: np.add.reduceat((reports & flag) != 0, bounds[:-1], dtype=np.int64)
    begin, end = np.flatnonzero(reports & BEGIN), np.flatnonzero(reports & END)
    owner = np.searchsorted(bounds, begin, side="right") - 1
    first = first_words(data, owner, begin, end)
    n = len(texts)
    return {
        "n_chars": count(CHARACTER) - 1,
        "n_words": np.bincount(owner, minlength=n),
        "n_distinct": np.bincount(owner[first], minlength=n),
        "n_capitals": count(IS_CAPITAL),
        "n_symbols": count(IS_SYMBOL),
    }


def text_measures(docs: DataFrame, keep: dict[str, str], text_col: str = "text") -> DataFrame:
    """The columns of ``keep`` (output name to input column) and the counts of each whole text.

    Words are runs of characters other than ASCII white space and differ by case; ``n_distinct``
    counts each word of a text once. A NULL text is empty.
    """
    outputs = ", ".join(f"{m} bigint" for m in MEASURES)
    return annotate(docs, keep, text_col, outputs, lambda: lambda texts: (None, measure(texts)))


def filter_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each place of every order of the filters.

    ``counts`` has, per ``part`` and string of ``failed`` filter letters, ``n`` documents, of which
    ``good`` and ``toxic`` ones. Returns one row per part, ``filter_order`` and ``step``.
    """
    orders = F.split(F.lit(",".join(map("".join, permutations(letters)))), ",")
    steps = F.sequence(F.lit(1), F.lit(len(letters)))
    rows = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(steps))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", letter)
    passed = lambda upto: F.call_function("translate", "failed", F.substring("filter_order", F.lit(1), upto), F.lit("")) == F.col("failed")
    first = fails & passed(F.col("step") - 1)
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    share = F.when(fails, F.col("n") * F.lit(factorial(len(letters))) / F.length("failed")).otherwise(0)
    return rows.groupBy("part", "filter_order", "step").agg(
        total(passed(F.col("step"))).alias("kept"),
        total(first).alias("removed"),
        total(fails & ~passed(F.col("step") - 1)).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(first, "good").alias("good_lost"),
        total(first, "toxic").alias("toxic_lost"),
        F.sum(share.cast("bigint")).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    min_words: int = 50,
    distinct_pct: int = 65,
    capitals_pct: int = 5,
) -> DataFrame:
    """Interaction of five filters, for every order in which they can run, per part of the corpus.

    A removes texts under ``min_words`` words, B those with fewer than ``distinct_pct`` percent
    different words, C those with more than ``capitals_pct`` percent capitals, D those with a
    symbol of ``SYMBOLS``, and E repeated texts: of all rows with the same text, wherever they are,
    only one with the smallest id passes. Per order and step: documents ``kept`` so far, ``removed``
    here, ``redundant`` (fail this filter, but removed before), ``unique_fails`` (fail no other
    filter), labelled good and toxic ones removed here, and ``shapley``, the removals of this
    filter summed over all orders.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1 counts); repeated labels of a document
    count once. A NULL part is the empty string, a NULL text is an empty text, and rows without an
    id have no labels and come last among equal texts. Without documents there are no rows.
    """
    is_one = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(c)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(is_one("quality"), is_one("toxic"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )
    failed = F.concat(
        F.when(F.col("n_words") < min_words, "A").otherwise(""),
        F.when(100 * F.col("n_distinct") < distinct_pct * F.col("n_words"), "B").otherwise(""),
        F.when(100 * F.col("n_capitals") > capitals_pct * F.col("n_chars"), "C").otherwise(""),
        F.when(F.col("n_symbols") > 0, "D").otherwise(""),
    )
    judged = text_measures(rows, {c: c for c in ("id", "part", "digest")}).select("id", "part", "digest", failed.alias("failed"))
    good, toxic = (F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic"))
    judged = stored(judged.join(marks, "id", "left").select("id", "part", "digest", "failed", good, toxic), "judged")
    # Every row counts as a repeated text; then one row of each text is moved to those that are not.
    groups = ["part", "failed", "quality", "toxic"]
    row = F.struct(F.col("id").isNull().alias("last"), "id", *groups)
    originals = judged.groupBy("digest").agg(F.min(row).alias("row")).groupBy(*[F.col(f"row.{g}").alias(g) for g in groups]).count()
    repeated = F.concat("failed", F.lit("E")).alias("failed")
    columns = ["part", "quality", "toxic"]
    counts = (
        judged.groupBy(*groups).count().select(*columns, repeated, "count")
        .union(originals.select(*columns, repeated, -F.col("count")))
        .union(originals.select(*columns, "failed", "count"))
        .groupBy("part", "failed")
        .agg(F.sum("count").alias("n"), *[F.sum(F.col(c) * F.col("count")).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    )
    return filter_orders(counts, "ABCDE")
