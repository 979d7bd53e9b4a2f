"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; near copies differ in few of them. To find all pairs within a maximum
distance, fingerprints are cut into segments. Two fingerprints within the distance must agree on
at least one segment up to a small number of bits, so every fingerprint looks up the small
Hamming ball around each of its segments in a table of segments, and the complete distance of
each match is verified.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.batches import annotate
from sifter.llm.components import components
from sifter.llm.tables import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over word shingles; zero for a text without words.

    ASCII letters are lower-cased and words parted at ASCII white space. Each shingle, or the
    whole sequence if it is shorter, is hashed with XXH64; a bit is set if it is set in more than
    half of the hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle_words + 1, 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    stops = ends[-n:].tolist()
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops, strict=True)], ">u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int, keep: dict[str, str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``fingerprint`` (the 64 bits as a signed number), one row per input row."""

    def start():
        signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
        return lambda texts: (None, {"fingerprint": [signed(fingerprint(t, shingle_words)) for t in texts]})

    return annotate(docs, keep, text_col, "fingerprint bigint", start)


def segments(max_distance: int, count: int) -> list[tuple[int, int, int]]:
    """Bit mask, first bit and search radius of each segment.

    If two fingerprints differed in more bits than its radius in every segment, they would differ
    in more than ``max_distance`` bits altogether: the radii add up to the distance less one for
    every segment but the first.
    """
    count = min(count, max_distance + 1)
    spare = max_distance - count + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    radius = [(spare + count - 1 - i) // count for i in range(count)]
    return [(((1 << b) - (1 << a)), a, r) for (a, b), r in zip(pairwise(cuts), radius, strict=True)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_fingerprints(fingerprints: DataFrame, max_distance: int, segment_count: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of the different ``fingerprint`` values within ``max_distance`` bits.

    Each pair comes from one segment only, the first that finds it.
    """
    table, probes, parts = [], [], segments(max_distance, segment_count)
    for i, (mask, first, radius) in enumerate(parts):
        width = mask.bit_count()
        table.append((i, _signed(mask), 0))
        for r in range(radius + 1):
            for flips in combinations(range(first, first + width), r):
                probes.append((i, _signed(mask), _signed(sum(1 << f for f in flips))))
    rows = lambda values: F.array(
        *[F.struct(F.lit(i).alias("segment"), F.lit(m).alias("mask"), F.lit(f).alias("flip")) for i, m, f in values]
    )

    def keyed(values: list[tuple[int, int, int]], name: str) -> DataFrame:
        each = fingerprints.select(F.col("fingerprint").alias(name), F.explode(rows(values)).alias("s"))
        return each.select(
            name, F.col("s.segment").alias("segment"),
            F.col(name).bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flip")).alias("value"),
        )

    differ = F.col("a").bitwiseXOR(F.col("b"))
    earlier = F.lit(False)
    first_found = F.lit(True)
    for i, (mask, _, radius) in enumerate(parts):
        first_found = first_found & ((F.col("segment") != i) | ~earlier)
        earlier = earlier | (F.bit_count(differ.bitwiseAND(F.lit(_signed(mask)))) <= radius)
    # Spark takes the exploded rows for no more than the table they come from, and would broadcast them.
    left, right = keyed(probes, "a").hint("merge"), keyed(table, "b")
    matches = left.join(
        right,
        (left["segment"] == right["segment"]) & (left["value"] == right["value"]) & (F.col("a") < F.col("b"))
        & (F.bit_count(differ) <= max_distance),
    ).select(left["segment"], "a", "b")
    return matches.where(first_found).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    keep: dict[str, str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_distance`` differing bits.

    One row per input row: the columns of ``keep`` (output name to input column), of which the
    first orders the documents, ``fingerprint``, ``component_id``, the smallest such value in the
    group (a document without near copies has its own), and ``group``, a number of the group. Groups are transitive. Equal
    fingerprints are compared once, however many documents share them. Texts without words,
    NULL included, have fingerprint zero and form a group with any others near zero.
    """
    keep = keep or {"doc_id": "doc_id"}
    order = next(iter(keep))
    prints = stored(with_fingerprints(docs, shingle_words, keep, text_col), "fingerprints")
    different = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("least")), "different")
    groups = components(near_fingerprints(different, max_distance))
    rooted = different.join(groups, different["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"
    )
    rooted = stored(rooted, "roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return prints.join(stored(named, "components"), "fingerprint").select(*keep, "fingerprint", "component_id", "group")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id come last, and equal ids are told apart by their texts; of rows that
    agree in both, one stays.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")
    )
    groups = near_duplicates(keyed, shingle_words, max_distance, {"id": "id", "key": "key"})
    first = groups.groupBy("group").agg(F.min(F.struct(F.isnull("id"), "id", "key")).alias("first"))
    first = stored(first.select("first.id", "first.key"), "kept")
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & a["key"].eqNullSafe(b["key"])
    kept = keyed.join(first, same(keyed, first), "left_semi")
    repeated = groups.groupBy("id", "key").count().where("count > 1")
    if not first.join(repeated, same(first, repeated), "left_semi").isEmpty():
        kept = kept.dropDuplicates(["id", "key"])
    return kept.select("row.*")
