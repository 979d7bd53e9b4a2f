"""Operators that look at one text at a time, against plain Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sifter.llm import credentials, decontamination, divergence, line_quality, packing, token_counts, url_filter

PIECES = [" ", " ", "\n", "\t", "a", "aa", "é", "1", ".", ",", "'s", "<|endoftext|>", " ", "漢", "😀", "\x85", "A", "the ", "ing"]


def random_texts(n: int = 3000) -> list[str]:
    pick = random.Random(7)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 30))) for _ in range(n)]


def text_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_counting(spark, sf001, odd_docs):
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_docs):
        for row in divergence.document_features(docs).collect():
            assert tuple(row[c] for c in divergence.DOCUMENT_COUNTS) == text_counts(row.row.text)


def test_noise_is_rejected_and_prose_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    features = divergence.document_features(docs)
    judged = divergence.judge(features, divergence.language_references(features)).select("row.quality", "base_failed", "kept")
    rows = [r for r in judged.collect() if not r.base_failed]
    good = [r.kept for r in rows if r.quality == 1]
    assert sum(good) >= 0.99 * len(good)
    assert not all(r.kept for r in rows if r.quality == 0)


def test_word_lists_without_common_words_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    prose = [r.text for r in docs.where("quality = 1 and lang = 'en' and n_chars > 1000").orderBy("doc_id").limit(5).collect()]
    common = {w for words in divergence.COMMON_WORDS.values() for w in words}
    # Made up for the test: the other words of each text, every one once.
    lists = [" ".join(dict.fromkeys(w for w in text.split() if w not in common)) for text in prose]
    references = divergence.language_references(divergence.document_features(docs))
    made = spark.createDataFrame([(t, t in prose) for t in prose + lists], "text string, prose boolean")
    rows = divergence.judge(divergence.document_features(made), references).collect()
    assert len(rows) == 10 and all(r.n_words >= 50 and r.class_distance <= 0.3 and not r.base_failed for r in rows)
    assert all(r.kept == r.row.prose for r in rows)


def test_verdicts_without_references(spark, odd_docs):
    features = divergence.document_features(odd_docs)
    nothing = divergence.language_references(features.limit(0))
    assert divergence.passing_rows(divergence.judge(features, nothing)).columns == odd_docs.columns


def test_distance_of_equal_and_disjoint_shares(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 1.0])], "p array<double>, q array<double>")
    assert [r[0] for r in df.select(divergence.js_distance(F.col("p"), F.col("q"))).collect()] == [0.0, 1.0]


def test_tokens_equal_the_tokenizer(vocabulary):
    texts = random_texts()
    expected = [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(vocabulary)(texts) == [len(ids) for ids in expected]
    assert [np.frombuffer(b, "<u4").tolist() for b in packing.Encoder(vocabulary)(texts)] == expected


def test_long_words_and_gaps_equal_the_tokenizer(vocabulary):
    pick = random.Random(9)
    say = lambda letters, n: "".join(pick.choices(letters, k=n))
    texts = [say("ab", 3000), "a" * 5001, say("the ing", 4000).replace(" ", ""), say("etaoin", 20_000), "x " + " " * 30_000 + "y", "é" * 3000, "." * 2001]
    texts += [say("etaoinshrdlu", 300_000), " " * 1_000_000]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert token_counts.TokenCounter(vocabulary)(texts) == [len(ids) for ids in expected]
    assert [np.frombuffer(b, "<u4").tolist() for b in packing.Encoder(vocabulary)(texts)] == expected


def test_token_counts_of_odd_rows(spark, odd_docs, vocabulary):
    rows = token_counts.count_tokens(odd_docs, vocabulary).collect()
    assert len(rows) == odd_docs.count() and (rows[0].n_bytes, rows[0].n_tokens) == (0, 0)
    assert token_counts.count_tokens(odd_docs.limit(0), vocabulary).count() == 0


def test_packed_pieces_hold_every_token_once(spark, odd_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, vocabulary, length=64).collect()
    for row in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64


def test_cuts_are_the_cheapest():
    pick = random.Random(3)
    for _ in range(100):
        positions = np.cumsum([0, *(pick.randint(1, 6) for _ in range(9))]).tolist()
        penalties = [0.0, *(pick.choice([0.0, 2.0, 5.0]) for _ in range(8)), 0.0]
        cost = dict(zip(positions, penalties, strict=True))
        best = {0: 0.0}
        for p in positions[1:]:
            best[p] = min(best[q] + 12 + cost[p] for q in positions if q < p <= q + 12)
        cuts = packing.best_cuts(positions, penalties, 12)
        assert all(0 < b - a <= 12 for a, b in zip(cuts, cuts[1:], strict=False))
        assert sum(12 + cost[c] for c in cuts[1:]) == best[positions[-1]]


def test_shared_passages_equal_a_search_for_every_window(spark):
    pick = random.Random(5)
    say = lambda n: " ".join(pick.choice(["One", "two.", "three", "élan", "5"]) for _ in range(n))
    items = [(i, say(pick.choice([0, 1, 3, 9, 10, 14]))) for i in range(12)] + [(None, None)]
    texts = [(i, say(pick.randint(0, 60)) + " " + (items[i % 12][1]).upper()) for i in range(40)] + [(None, None), (41, "")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = decontamination.words(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    expected = []
    for doc, text in texts:
        words, hit, found = decontamination.words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        expected.append((doc, len(words), len(hit), sorted(found)))
    docs, tests = spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    for block_chars in (10**6, 100):
        rows = decontamination.find_test_items(docs, tests, block_chars=block_chars).collect()
        assert [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows] == expected


def test_credentials_by_pattern_and_by_format(spark):
    pick = random.Random(1)
    code = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    # Made-up credentials for the test.
    rows = [(i, f"the token = \"{code(40)}\" here") for i in range(60)]
    rows += [(90, f"lost {code(31)} there"), (91, "password: short"), (92, None), (93, "AKIA" + "A1" * 8), (94, "ordinary-words.and-more1")]
    found = {r.doc_id: r.spans for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0]] == [("assign", 4, 53), ("hex", 13, 53)]
    assert [s.kind for s in found[90]] == ["format"] and [s.kind for s in found[93]] == ["access"]
    assert not found[91] and not found[92] and not found[94]


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    judge = url_filter.UrlJudge(rules, ("casino",), ("free", "bet"), 2)
    urls = [
        "http://WWW.Example.net/en/1?x=http://y", "https://a.net/de", "http://a.net", "http://free-bet.org/", "http://alphabet.org/free",
        "http://casino.org#a", None, "no address",
    ]
    out = judge(urls)
    assert out["verdict"] == ["allow", "block", "allow", "block", "allow", "block", "allow", "allow"]
    assert out["host"][:3] == ["www.example.net", "a.net", "a.net"] and out["path"][:3] == ["/en/1", "/de", ""]
    assert out["rule"][:4] == ["example.net/en/", "net/", None, None] and out["host"][6:] == ["", ""]


def test_line_marginals_equal_a_sum_over_all_states():
    pick = np.random.default_rng(2)
    model = line_quality.LineModel(pick.normal(size=line_quality.FEATURES), pick.normal(size=(2, 2)))
    lengths = np.array([3, 1, 4])
    ids = line_quality.feature_ids(pick.integers(0, line_quality.BINS, (8, len(line_quality.MEASURES))), lengths)
    good, start = [], 0
    for n in lengths:
        logits, total, up = model.weights[ids[start : start + n]].sum(axis=1), 0.0, np.zeros(n)
        for code in range(2**n):
            states = [code >> i & 1 for i in range(n)]
            p = np.exp(sum(s * x for s, x in zip(states, logits)) + sum(model.moves[a, b] for a, b in zip(states, states[1:])))
            total, up = total + p, up + p * np.array(states)
        good += (up / total).tolist()
        start += n
    assert np.allclose(model.marginals(ids, lengths)[0], good)


def test_quality_of_held_out_documents(spark, sf01, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = line_quality.score_documents(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in rows) >= 0.95 * len(rows)
    scores = line_quality.score_documents(odd_docs, labels.limit(0)).collect()
    assert len(scores) == odd_docs.count() and all(r.score == 0.5 for r in scores)
