"""Operators that compare documents with one another, tool calls and the whole pipeline."""

from __future__ import annotations

import json
import random

import corpus_pipeline
from sifter.llm.components import components
from sifter.llm.line_chunks import remove_repeated_chunks
from sifter.llm.simhash import near_duplicates, near_fingerprints, one_per_group, segments
from sifter.llm.tool_calls import link_tool_calls


def test_all_near_fingerprints_are_found(spark):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for x in list(prints):
        for _ in range(3):
            prints.add(x ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))))
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint bigint")
    near = lambda d: {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= d}
    for distance in (0, 1, 4):
        rows = near_fingerprints(table, distance).collect()
        assert sorted(map(tuple, rows)) == sorted(near(distance))
        assert sum(r for *_, r in segments(distance, 3)) == distance - len(segments(distance, 3)) + 1


def test_near_fingerprints_do_not_pass_through_one_process(spark):
    table = spark.range(10).withColumnRenamed("id", "fingerprint")
    plan = near_fingerprints(table, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_paths_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5)).collect()}
    assert roots == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 203)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    groups = near_duplicates(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {1}
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({r.group for r in groups})


def test_repeated_blocks_stay_once(spark):
    block = "Shared first line here\nShared second line here\nShared third line\nShared fourth line"
    long_line = " ".join(f"word{i}" for i in range(60))
    texts = [f"Own {i} start\nOwn {i} more\n{long_line}\n{block}\n{long_line} again\nEnd {i}\nLast {i}" for i in range(6)]
    rows = [*enumerate(texts), (6, None), (7, ""), (8, texts[0])]
    out = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert out[0].text == texts[0] and out[0].removed_lines == 0
    for i in range(1, 6):
        left = out[i].text.split("\n")
        assert {f"Own {i} start", f"Own {i} more", f"End {i}", f"Last {i}"} <= set(left)
        assert long_line not in left and len(left) <= len(texts[i].split("\n")) - 4
    assert out[6].text is None and out[7].text == "" and out[8].removed_lines > 0


def test_shared_passages_of_short_lines_are_removed(spark):
    pick = random.Random(3)
    line = lambda n: " ".join(f"w{pick.getrandbits(40)}" for _ in range(n))
    rows, own = [], {}
    for n_words in range(51, 151, 3):
        passage = []
        while (missing := n_words - sum(len(x.split()) for x in passage)) > 0:
            passage += [line(min(missing, pick.randint(3, 30)))] + [""] * (pick.random() < 0.2)
        passage = passage if passage[-1] else passage[:-1]
        for copy in range(3):
            before, after = ([line(pick.randint(3, 30)) for _ in range(4)] for _ in range(2))
            own[len(rows)] = (before + passage * (copy == 0) + after, len(passage) * (copy > 0))
            rows.append((len(rows), "\n".join(before + passage + after)))
    out = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.text.split("\n"), r.removed_lines) for r in out} == own


def test_few_short_words_alike_by_chance_stay(spark):
    end = "\nYes indeed.\nAnd so on."
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) + end for i in range(5)]
    out = remove_repeated_chunks(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in out} == {i: (t, 0) for i, t in enumerate(texts)}


def test_line_stage_keeps_columns_of_clashing_names(spark):
    block = "\n".join(" ".join(f"word{i}x{j}" for j in range(20)) for i in range(4))
    rows = [(1, block, 7, "a", 0), (2, f"own line\n{block}", 8, "b", 0), (3, None, None, None, None), (4, block, 9, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, removed_lines int, row string, n_chars int")
    out = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} == {rows[0], (2, "own line", 8, "b", 8), rows[2]}


def test_lines_repeated_within_a_text_stay_once(spark):
    text = "\n".join(["one line of five words"] * 35)
    row = remove_repeated_chunks(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert set(row.text.split("\n")) == {"one line of five words"}
    assert len(row.text.split("\n")) == 35 - row.removed_lines


def test_repeated_blocks_of_odd_rows(odd_docs):
    assert remove_repeated_chunks(odd_docs).count() == odd_docs.count()
    assert remove_repeated_chunks(odd_docs.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up conversation for the test.
    calls = [
        {"id": "b", "name": "add", "arguments": '{"y": "$result:a", "x": 2}'},
        {"id": "a", "name": "add", "arguments": '{"x":1.5}'},
        {"id": "c", "name": "none", "arguments": "not json"},
        {"id": "d", "name": "add", "arguments": '{"z": 1, "x": "$result:d"}'},
    ]
    messages = spark.createDataFrame(
        [(1, 0, "assistant", None, json.dumps(calls), None), (1, 1, "tool", "ok", None, "a"), (1, 2, "tool", "fine", None, "b"),
         (None, None, None, None, None, None), (2, 0, "assistant", "", "[", None), (1, 3, "tool", "late", None, "d")],
        "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string",
    )
    tools = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "string", False)],
                                  "tool string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in link_tool_calls(messages, tools).collect()}
    assert rows["a"].record == '{"arguments":{"x":1.5},"id":"a","name":"add","result":"ok"}'
    assert (rows["a"].level, rows["b"].level, rows["d"].level) == (0, 1, None)
    assert rows["b"].record == '{"arguments":{"x":2,"y":"$result:a"},"id":"b","name":"add","result":"fine"}'
    assert rows["a"].problems == rows["b"].problems == []
    assert rows["c"].problems == ["malformed_arguments", "no_result", "unknown_tool"]
    assert rows["d"].problems == ["unexpected_argument", "unresolved_reference"]


def test_references_mean_the_nearest_earlier_call(spark):
    """Made-up conversations in which few ids are used again and again."""
    pick, messages, expected = random.Random(6), [], {}
    for conv in range(30):
        calls = [(turn, pick.choice("abc"), pick.choice(["a", "b", "c", "d", None])) for turn in range(8)]
        needed = {}
        for turn, own, ref in calls:
            body = {"x": f"$result:{ref}"} if ref else {"x": 1}
            messages.append((conv, turn, "assistant", None, json.dumps([{"id": own, "name": "add", "arguments": json.dumps(body)}]), None))
            same = [t for t, other, _ in calls if other == ref]
            needed[turn] = max((t for t in same if t < turn), default=min(same, default=-1)) if ref else None
        for turn in needed:
            path, level = turn, 0
            while level is not None and needed[path] is not None:
                path, level = needed[path], level + 1
                level = None if path == -1 or level > len(calls) else level
                if level is None:
                    break
            expected[conv, turn] = level
    rows = link_tool_calls(
        spark.createDataFrame(messages, "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string"),
        spark.createDataFrame([("add", "x", "number", True)], "tool string, parameter string, type string, required boolean"),
    ).collect()
    assert {(r.conv_id, r.turn): r.level for r in rows} == expected
    assert all(("unresolved_reference" in r.problems) == (r.level is None) and "wrong_type" not in r.problems for r in rows)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "stage")
    pieces = corpus_pipeline.packed(spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 0
