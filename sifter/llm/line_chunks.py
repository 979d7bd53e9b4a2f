"""Remove blocks of lines that repeat across documents.

Two kinds of blocks are compared. Every run of lines that just reaches 50 words counts, from each
line on and up to each line; together such runs cover any longer passage that documents share,
whatever stands around it. Shorter blocks are found by chunks: a document is cut where a hash
rolling over the last lines takes certain values. The cuts depend on the content alone, so a shared
block is mostly cut alike wherever it stands. Blocks whose hashes occur more than once are compared
by SHA-256, and all but the first occurrence are removed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from hashlib import sha256
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.llm.batches import annotate
from sifter.llm.tables import stored

# Lines that the rolling hash covers, and the average number of lines between two cuts.
ROLLING_LINES = 2
CUT_EVERY = 4
# Words from which on any run of lines is compared.
RUN_WORDS = 50
# Words that a shorter chunk needs: a few short lines can be alike by chance.
CHUNK_WORDS = 10
# Bits of the filter that picks the blocks whose texts are compared; a fuller one only picks more.
FILTER_BITS = 1 << 26


def chunks(lines: list[str], words: list[int]) -> set[tuple[int, int]]:
    """First line and line after the last of each chunk between cuts and long lines."""
    out: set[tuple[int, int]] = set()
    start, recent = 0, []

    def close(stop: int) -> None:
        if sum(1 for n in words[start:stop] if n) >= 2 and sum(words[start:stop]) >= CHUNK_WORDS:
            out.add((start, stop))

    for i, line in enumerate(lines):
        if words[i] >= RUN_WORDS:
            close(i)
            start, recent = i + 1, []
            continue
        recent = [*recent[1 - ROLLING_LINES :], xxhash.xxh64_intdigest(line)]
        if sum(h * 31**k for k, h in enumerate(reversed(recent))) % CUT_EVERY == 0:
            close(i + 1)
            start = i + 1
    close(len(lines))
    return out


def runs(words: list[int]) -> set[tuple[int, int]]:
    """The shortest run of at least ``RUN_WORDS`` words from each line on, and up to each line.

    Of several lines without words in a row, only the first starts a run; none ends one.
    """
    before = list(accumulate(words, initial=0))
    out: set[tuple[int, int]] = set()
    for i, n in enumerate(words):
        if (n or not i or words[i - 1]) and before[-1] - before[i] >= RUN_WORDS:
            out.add((i, bisect_left(before, before[i] + RUN_WORDS)))
        if n and before[i + 1] >= RUN_WORDS:
            out.add((bisect_right(before, before[i + 1] - RUN_WORDS) - 1, i + 1))
    return out


def blocks(text: str | None) -> list[tuple[int, int, str]]:
    """First line, line after the last, and text of each block that may be removed."""
    lines = (text or "").split("\n")
    words = [len(line.split()) for line in lines]
    at = list(accumulate((len(line) + 1 for line in lines), initial=0))
    return [(a, b, text[at[a] : at[b] - 1]) for a, b in sorted(chunks(lines, words) | runs(words))]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit set of fixed size in which the bit of each hash is set."""
    slot = F.pmod("hash", F.lit(bits))
    word = hashes.select(F.floor(slot / 64).cast("bigint").alias("word"), F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))").alias("bit"))
    rows = word.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out


def remove_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` with repeated blocks cut from its texts, and ``removed_lines``.

    The first occurrence, by id and position, stays, except for lines that also repeat an earlier
    block; so every line stays at least once. Rows that agree in id and text count as one
    document and stay alike. Chunks of fewer than ``CHUNK_WORDS`` words always stay. A text that consists of repeated blocks becomes empty; NULL stays
    NULL. All other columns are kept, also one named ``removed_lines``, which then is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("text"))
    keep = {"id": "id", "key": "key"}

    def hashed():
        return lambda texts: (None, {"hashes": [[_hash(b) for *_, b in blocks(t)] for t in texts]})

    hashes = annotate(keyed, keep, "text", "hashes array<bigint>", hashed).distinct()
    repeated = hashes.select(F.explode("hashes").alias("hash")).groupBy("hash").count().where("count > 1")
    shared = docs.sparkSession.sparkContext.broadcast(_filter(repeated, filter_bits))

    def picked():
        bits = shared.value

        def step(texts):
            rows, out = [], {"start": [], "stop": [], "digest": []}
            for i, text in enumerate(texts):
                for start, stop, block in blocks(text):
                    h = _hash(block)
                    if int(bits[h % filter_bits // 64]) >> (h % 64) & 1:
                        rows.append(i)
                        for values, value in zip(out.values(), (start, stop, sha256(block.encode()).digest()), strict=True):
                            values.append(value)
            return rows, out

        return step

    found = stored(annotate(keyed, keep, "text", "start int, stop int, digest binary", picked), "blocks")
    place = F.struct("id", "key", "start")
    same = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored, so that the join can split a block that very many documents have.
    same = stored(same.where("first != last").select("digest", "first"), "first-blocks")
    # Within its own document, the first occurrence is not cut by others that overlap it.
    beside = F.col("id").eqNullSafe(F.col("first.id")) & F.col("key").eqNullSafe(F.col("first.key"))
    overlaps = beside & (F.col("start") - F.col("first.start") < F.col("stop") - F.col("start"))
    later = found.join(same, "digest").where(~overlaps).select("id", "key", "start", "stop").distinct()
    # What stays are the gaps between the blocks, and all after the last one.
    earlier = Window.partitionBy("id", "key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    gaps = later.withColumn("from", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    gap = F.when(F.col("start") > F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("n")))
    cuts = gaps.groupBy("id", "key").agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("stop").alias("end"))
    joined = keyed.alias("d").join(
        cuts.alias("s"), F.col("d.id").eqNullSafe(F.col("s.id")) & F.col("d.key").eqNullSafe(F.col("s.key")), "left"
    )
    # The outer array holds the lines, so that the text is split once and not for every gap.
    left = F.transform(F.array(F.split("text", "\n")), lambda lines: F.concat(
        F.flatten(F.transform("gaps", lambda g: F.slice(lines, g["from"] + 1, g["n"]))),
        F.slice(lines, F.col("end") + 1, F.size(lines)),
    ))
    text = F.when(F.col("end").isNull(), F.col("text")).otherwise(F.array_join(left[0], "\n"))
    removed = F.col("end") - F.aggregate("gaps", F.lit(0), lambda n, g: n + g["n"])
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )
