"""Filter audits, SentencePiece round trips and ranked search against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from sifter.llm import filter_audit, lexical_search, queries, sentence_pieces

PIECES = [
    " ", " ", " ", "\n", "\t", "a", "aa", "é", "1", ".", "A", "'s", "<s>", "</s>", " ", "漢", "😀", "\x85", "▁", "the ", "ing", "\0", "#",
    "seventeen_letters_", "seventeen_letters-",
]


def random_texts(n: int, seed: int = 7) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(text), len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))


def test_measures_equal_plain_counting():
    texts = [*random_texts(3000), None, "", "x" * 300_000, "é " * 100_000]
    counted = filter_audit.measure(texts)
    assert list(zip(*(counted[m].tolist() for m in filter_audit.MEASURES), strict=True)) == [measures(t or "") for t in texts]


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    """Every filter order run one document after another."""
    ids = defaultdict(list)
    for doc, text, _ in docs:
        ids[text or ""].append(doc)
    rows = []
    for doc, text, part in docs:
        chars, words, distinct, capitals, symbols = measures(text or "")
        fails = [words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * chars, symbols > 0, any(i < doc for i in ids[text or ""])]
        rows.append((part or "", {f for f, x in zip("ABCDE", fails, strict=True) if x}, *labels.get(doc, (0, 0))))
    out, removals = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                fail = [r for r in rows if r[0] == part and letter in r[1]]
                removals[part, letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(fail) - len(gone), sum(r[1] == {letter} for r in fail),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                ]
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in out.items()}


def audit_rows(df) -> dict:
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = list(map(tuple, df.select(*columns).collect()))
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def test_filter_orders_equal_filters_run_in_turn(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
    rows += [(10**6 + i, t, s) for i, (t, s) in enumerate([(None, None), ("", ""), (rows[0][1], "new"), ("x", "new"), (rows[3][1], None)])]
    more = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    marks = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    assert audit_rows(filter_audit.audit_filters(more, labels.union(labels))) == plain_audit(rows, marks)


def test_filter_audit_of_odd_rows(spark, odd_docs, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = audit_rows(filter_audit.audit_filters(odd_docs, labels, part_col="lang"))
    assert {k[0] for k in rows} == {"", "en", "de", "xx", "fr"}
    # Of the three rows with "a b c" and the two empty ones, one each is no repeat.
    assert sum(v[1] for k, v in rows.items() if k[1:] == ("EABCD", 1)) == 3
    assert filter_audit.audit_filters(odd_docs.limit(0), labels, part_col="lang").count() == 0


def test_pieces_equal_the_library(model_file):
    pieces, library = sentence_pieces.Pieces(model_file, limit=50), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = random_texts(3000)
    for some in (texts[:1500], texts[1500:], texts):
        assert [i.tolist() for i in pieces.encode(some, True)] == library.encode(some, add_eos=True)
    assert len(pieces.known) < 200
    pick = random.Random(2)
    rows = [[pick.choice([0, 264, 259, 28705, 523, 300, 35, 150, 200, 230, 240]) for _ in range(pick.randint(0, 6))] for _ in range(3000)]
    assert list(map(pieces.decode, rows)) == library.decode(rows)


def test_long_words_are_encoded_quickly(model_file):
    pieces = sentence_pieces.Pieces(model_file)
    for text in ("a" * 1_000_000, " " * 1_000_000, "é" * 500_000):
        assert pieces.decode(pieces.encode([text], True)[0].tolist()) == text


def test_round_trip_of_documents(spark, sf001, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.sentence_piece_round_trip(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))


def test_round_trip_of_odd_rows(spark, odd_docs, model_file):
    encoded = sentence_pieces.encode_texts(odd_docs, model_file, {"doc_id": "doc_id", "text": "text", "n": "spans"}, end=False)
    decoded = sentence_pieces.decode_ids(encoded, model_file, {"n": "n", "before": "text"}).collect()
    assert len(decoded) == odd_docs.count() and all(r.text == (r.before or "") for r in decoded)
    assert sentence_pieces.encode_texts(odd_docs.limit(0), model_file).count() == 0


def plain_search(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    """Scores of all documents for all items."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // all_terms if all_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            scores += [(-score, doc is None, doc or 0)] * (score > 0)
        out += [(item, rank, None if none else doc, -s) for rank, (s, none, doc) in enumerate(sorted(scores)[:limit], 1)]
    return out


def ranked(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0] is None, r[0], r[1]))


def test_ranks_equal_scores_of_all_documents(spark, sf001):
    texts = lambda table, key: list(map(tuple, spark.read.parquet(f"{sf001}/{table}.parquet").select(key, "text").collect()))
    docs, items = texts("documents", "doc_id"), texts("benchmark", "item_id")
    assert ranked(queries.benchmark_neighbours(spark, sf001)) == plain_search(docs, sorted(items), 50)


def test_reading_stops_early_with_the_same_ranks(spark, monkeypatch):
    pick = random.Random(3)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 30)
    say = lambda n: " ".join(f"W{int(pick.paretovariate(0.6)) % 60}" for _ in range(n))
    docs = [(i, say(pick.randint(0, 40))) for i in range(300)] + [(None, "w1 w2"), (None, None), (7, "w1"), (7, "w1")]
    docs += [(1000 - i, "w1 w2 w3") for i in range(40)]
    items = [(i, say(pick.randint(0, 12))) for i in range(12)] + [(20, None), (21, "unheard"), (22, "w1")]
    for limit in (1, 5, 400):
        found = lexical_search.search(
            spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), limit
        )
        assert ranked(found) == plain_search(docs, items, limit)


def test_lists_in_blocks_give_the_best_of_all():
    pick = random.Random(5)
    rng = np.random.default_rng(4)
    for _ in range(50):
        held = rng.random((200, 6)) < pick.choice([0.1, 0.5, 0.9])
        document, word = np.nonzero(held)
        impacts = rng.integers(1, 6, len(document))
        weights, terms = rng.integers(0, 4, 6), np.array(sorted(pick.sample(range(6), pick.randint(0, 6))), np.int64)
        scores = np.zeros(200, np.int64)
        np.add.at(scores, document, impacts * (weights * np.isin(np.arange(6), terms))[word])
        expected = [(d, s) for s, d in sorted((-s, d) for d, s in enumerate(scores.tolist()) if s > 0)][:10]
        found, best = lexical_search.ImpactLists(document, word, impacts, 200, 6).best(terms, weights[terms], 10)
        assert [(d, -s) for d, s in zip(found.tolist(), best.tolist(), strict=True)] == expected


def test_search_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(None, "A"), (None, "word"), (1, None), (2, "漢字 B"), (2, "漢字 B")], "item_id int, text string")
    found = ranked(lexical_search.search(odd_docs, items))
    assert [r[:3] for r in found if r[0] == 2] == [(2, 1, 5), (2, 2, 2), (2, 3, 2), (2, 4, None)]
    assert {r[2] for r in found if r[0] is None} == {2, 3, None}
    assert lexical_search.search(odd_docs.limit(0), items).count() == lexical_search.search(odd_docs, items.limit(0)).count() == 0
