"""Ranked search for the words of queries, with exact scores and without random access.

Per word, the documents that hold it are listed by falling impact. All lists of a query are read
from the top at the same time. What was read gives every document a lower score, and the heads of
the lists not yet read for it give an upper one. A document whose upper score falls below the
last place of the lower scores is out; reading ends when the scores of all others are settled.

Documents are searched where they lie, a bounded block at a time. Only the best of each task are
compared with one another, so no score of another document is ever moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sifter.llm.batches import annotate
from sifter.llm.decontamination import words
from sifter.llm.tables import stored

# Entries of each list read in the first round; every later round reads four times as many.
FIRST_READ = 256
# Words with their counts that are searched at the same time in one task.
BLOCK_ENTRIES = 4_000_000
# Bytes of query words that are shared with all tasks at once.
QUERY_BYTES = 16_000_000


def impact(count: np.ndarray, document_words: np.ndarray, documents: int, all_words: int) -> np.ndarray:
    """Share of a word's weight, in millionths, that a document gets for holding it ``count`` times.

    It grows ever more slowly with the count, and falls with the length of the document.
    """
    length = 50 + 50 * document_words * documents // all_words
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def word_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of the ``documents`` have: rare words count for more."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """For each word, the documents of one block that hold it, by falling impact."""

    def __init__(self, document: np.ndarray, word: np.ndarray, impacts: np.ndarray, n_documents: int, n_words: int):
        order = np.lexsort((-impacts, word))
        self.documents, self.impacts, self.n_documents = document[order], impacts[order], n_documents
        self.begin = np.searchsorted(word[order], np.arange(n_words + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, limit: int, floor_score: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the highest scores and these scores; of equal ones the first documents.

        Documents that score nothing, or less than ``floor_score``, are left out.
        """
        begin, size = self.begin[terms], self.begin[terms + 1] - self.begin[terms]
        lower, in_play = np.zeros(self.n_documents, np.int64), np.ones(self.n_documents, bool)
        read, until = [], 0
        while True:
            start, until = until, 4 * until or FIRST_READ
            count = np.clip(size, start, until) - start
            count[size <= start] = 0
            at = np.repeat(begin + start - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner = np.repeat(np.arange(len(terms)), count)
            stay = in_play[self.documents[at]]
            at, owner = at[stay], owner[stay]
            np.add.at(lower, self.documents[at], weights[owner] * self.impacts[at])
            left = size > until
            if not left.any():
                break
            # The most that each list can still add to a document not yet met in it.
            heads = np.zeros(len(terms), np.int64)
            heads[left] = weights[left] * self.impacts[begin[left] + until]
            read.append((self.documents[at], owner))
            open_part = np.full(self.n_documents, heads.sum())
            for met, lists in read:
                np.subtract.at(open_part, met, heads[lists])
            last = np.partition(lower, -limit)[-limit] if limit <= len(lower) else 0
            in_play &= lower + open_part >= max(last, floor_score, 1)
            if not open_part[in_play].any():
                break
        found = np.flatnonzero(in_play & (lower >= max(floor_score, 1)))
        found = found[np.argsort(-lower[found], kind="stable")[:limit]]
        return found, lower[found]


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Ids and different words of the queries, a bounded number of bytes at a time."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).orderBy("id").toLocalIterator()
    block, used = [], 0
    for key, same in groupby(rows, key=lambda r: r.id):
        found = sorted({w for r in same for w in words(r.text)})
        block.append((key, found))
        used += sum(map(len, found))
        if used > QUERY_BYTES:
            yield block
            block, used = [], 0
    if block:
        yield block


def _count_words(docs: DataFrame, id_col: str, text_col: str, vocabulary) -> DataFrame:
    """``id``, ``n_words`` and the words of the shared vocabulary in each text with their counts."""

    def start():
        known = vocabulary.value

        def step(texts):
            split = [words(t) for t in texts]
            sizes = np.array([len(s) for s in split], np.int64)
            ids = np.fromiter((i for s in split for i in map(known.get, s, repeat(-1))), np.int64, sizes.sum())
            owner = np.repeat(np.arange(len(texts)), sizes)[ids >= 0]
            pairs, counts = np.unique(owner * len(known) + ids[ids >= 0], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * len(known))
            return None, {
                "n_words": sizes, "words": np.split((pairs % max(len(known), 1)).astype(np.int32), cuts), "counts": np.split(counts, cuts),
            }

        return step

    return annotate(docs, {"id": id_col}, text_col, "n_words bigint, words array<int>, counts array<bigint>", start)


def _best_per_task(counted: DataFrame, shared, limit: int, documents: int, all_words: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score`` of the best documents of each task."""
    schema = StructType([StructField("query", LongType()), counted.schema["id"], StructField("score", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best: dict[int, list[tuple]] = {}

        def search(block: pa.Table) -> None:
            # In the order of their ids, so that the first of equal scores has the smallest id.
            block = block.take(pc.sort_indices(block["id"], null_placement="at_end")).combine_chunks()
            held = block["words"].combine_chunks()
            sizes = np.diff(held.offsets.to_numpy())
            document = np.repeat(np.arange(len(block)), sizes)
            counts = block["counts"].combine_chunks().flatten().to_numpy()
            word = held.flatten().to_numpy()
            impacts = impact(counts, block["n_words"].to_numpy()[document], documents, all_words)
            lists = ImpactLists(document, word, impacts, len(block), len(weights))
            for query, terms in enumerate(queries):
                before = best.get(query, [])
                bar = -before[-1][0] if len(before) == limit else 0
                found, scores = lists.best(terms, weights[terms], limit, bar)
                rows = [(-s, i is None, i) for s, i in zip(scores.tolist(), block["id"].take(found).to_pylist(), strict=True)]
                if rows:
                    best[query] = sorted(before + rows, key=lambda r: r[:2] if r[1] else r)[:limit]

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("words").flatten())
            if entries > BLOCK_ENTRIES:
                search(pa.Table.from_batches(held))
                held, entries = [], 0
        if entries:
            search(pa.Table.from_batches(held))
        rows = [(query, i, -s) for query, found in best.items() for s, _, i in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    return counted.where(F.size("words") > 0).mapInArrow(run, schema)


def search(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``limit`` documents with the highest scores for each query.

    Words are runs of digits, ASCII letters (lower-cased) and characters beyond ASCII. A document
    scores for each different word of the query that it holds: the word's weight, which falls with
    the number of documents that have it, times ``impact``. Returns the query's id, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores are ranked by ascending id, a NULL id last.

    All texts are searched whole. Documents that score nothing are left out, as are queries that
    match none. Queries with the same id are one query, NULL included; repeated rows of the
    documents are ranked each. Queries are shared with the tasks in blocks of a bounded size;
    each block reads the documents once.
    """
    spark = docs.sparkSession
    number, query_id = StructField("query", LongType()), StructField(query_col, queries.schema[query_col].dataType)
    doc_id = StructField("doc_id", docs.schema[id_col].dataType)
    out = spark.createDataFrame([], StructType([query_id, StructField("rank", IntegerType()), doc_id, StructField("score", LongType())]))
    for block in _query_blocks(queries, query_col, query_text_col):
        vocabulary = {w: i for i, w in enumerate(sorted({w for _, found in block for w in found}))}
        counted = stored(_count_words(docs, id_col, text_col, spark.sparkContext.broadcast(vocabulary)), "counted")
        documents, all_words = counted.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for word, holding in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            weights[word] = word_weight(documents, holding)
        terms = [np.array([vocabulary[w] for w in found], np.int64) for _, found in block]
        best = _best_per_task(counted, spark.sparkContext.broadcast((terms, weights)), limit, documents, all_words)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        ids = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], StructType([number, query_id]))
        out = out.union(ranked.join(ids, "query").select(query_col, "rank", "id", "score"))
    return out
