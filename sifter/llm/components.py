"""Connected components of large graphs by alternating star operations.

Links are only ever grouped by node with a running minimum and joined back, so a node with very
many neighbours is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.tables import stored


def forest(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the same nodes within each task, without any cycle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        out = [(x, root(x)) for x in parent]
        out = [(a, b) for a, b in out if a != b]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node that has a link.

    ``links`` has the bigint columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    """
    stars = stored(forest(links), "links")
    before = None
    while True:
        # Every neighbour of a node that is larger than the node moves to its smallest neighbour.
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a > b").distinct(), "links")
        # Then the node itself and its smaller neighbours do.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(small.union(least.select("a", "m")).distinct(), "links")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct()
    )
