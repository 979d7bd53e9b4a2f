"""Find credentials in texts by patterns and by inferred formats.

Known patterns find most credentials and label them. From a sample of these labelled values a
probabilistic automaton is inferred per kind: the values form a prefix tree over character
classes, and states whose continuations do not differ significantly are merged. Every other
string that could be a credential is then scored by its likelihood under these formats.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.batches import annotate
from sifter.llm.tables import stored

# Kind, pattern, group whose length counts, and the least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    ("hex", r"([0-9a-f]+)", 1, 32),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
FORMAT_KIND = "format"
FOUND = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"

_compiled = {kind: (re.compile(p, re.ASCII), group, least) for kind, p, group, least in PATTERNS}
# The same maximal runs as the pattern "hex" finds, without stopping at every short one.
_long_hex = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Other candidates hold both letters and digits.
_candidate = re.compile(
    r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}"
)

_CLASSES = str.maketrans(
    {c: "a" for c in "abcdef"} | {chr(c): "g" for c in range(ord("g"), ord("z") + 1)}
    | {c: "A" for c in "ABCDEF"} | {chr(c): "G" for c in range(ord("G"), ord("Z") + 1)} | {c: "0" for c in "0123456789"}
)


def find_patterns(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of each pattern match, and of other candidates (kind "")."""
    text, out = text or "", []
    for kind, (pattern, group, least) in _compiled.items():
        if kind == "hex":
            out += [(kind, *m.span(), m[0]) for m in _long_hex.finditer(text)]
        elif kind == "assign" or "AKIA" in text:
            out += [(kind, *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    # Both lists run from left to right, so each found span is passed once.
    taken, nth, last_end = sorted((a, b) for _, a, b, _ in out), 0, 0
    for m in _candidate.finditer(text):
        while nth < len(taken) and taken[nth][0] < m.end():
            last_end = max(last_end, taken[nth][1])
            nth += 1
        if last_end <= m.start():
            out.append(("", *m.span(), m[0]))
    return out


@dataclass
class State:
    visits: int = 0
    ends: int = 0
    edges: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


class Format:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05):
        self.states = [State()]
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        examples = [e.translate(_CLASSES) for e in examples]
        for example in examples:
            self._add(example)
        self._merge_all()
        scores = sorted(self.score_classes(e) for e in examples)
        self.threshold = scores[len(scores) // 20] if scores else math.inf

    def _add(self, example: str) -> None:
        state = self.states[0]
        for symbol in example:
            state.visits += 1
            state.edges[symbol] = state.edges.get(symbol, 0) + 1
            if symbol not in state.next:
                state.next[symbol] = len(self.states)
                self.states.append(State())
            state = self.states[state.next[symbol]]
        state.visits += 1
        state.ends += 1

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether two relative frequencies differ by more than Hoeffding's bound."""
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, one: int, other: int) -> bool:
        todo = [(one, other)]
        while todo:
            a, b = (self.states[i] for i in todo.pop())
            if self._differ(a.ends, a.visits, b.ends, b.visits):
                return False
            for symbol in a.edges.keys() | b.edges.keys():
                if self._differ(a.edges.get(symbol, 0), a.visits, b.edges.get(symbol, 0), b.visits):
                    return False
                if symbol in a.next and symbol in b.next:
                    todo.append((a.next[symbol], b.next[symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            i, j = todo.pop()
            a, b = self.states[i], self.states[j]
            a.visits += b.visits
            a.ends += b.ends
            for symbol, count in b.edges.items():
                a.edges[symbol] = a.edges.get(symbol, 0) + count
                if symbol in a.next:
                    todo.append((a.next[symbol], b.next[symbol]))
                else:
                    a.next[symbol] = b.next[symbol]

    def _merge_all(self) -> None:
        """Settle states from the root on: each new one joins a compatible settled one or stays."""
        settled = [0]
        while True:
            kept = set(settled)
            border = [(s, symbol, t) for s in settled for symbol, t in self.states[s].next.items() if t not in kept]
            if not border:
                return
            source, symbol, target = max(border, key=lambda e: self.states[e[2]].visits)
            same = next((s for s in settled if self._compatible(s, target)), None)
            if same is None:
                settled.append(target)
            else:
                self.states[source].next[symbol] = same
                self._fold(same, target)

    def score_classes(self, classes: str) -> float:
        """Mean log likelihood per character; minus infinity where the automaton has no way."""
        state, total = self.states[0], 0.0
        for symbol in classes:
            if symbol not in state.next:
                return -math.inf
            total += math.log(state.edges[symbol] / state.visits)
            state = self.states[state.next[symbol]]
        return (total + math.log(state.ends / state.visits)) / (len(classes) + 1) if state.ends else -math.inf

    def accepts(self, value: str) -> bool:
        return self.score_classes(value.translate(_CLASSES)) >= self.threshold


def learn_formats(found: DataFrame, examples: int = 500, longest: int = 128) -> dict[str, Format]:
    """One format per kind, from at most ``examples`` different labelled values of it.

    The sample is the values with the smallest hashes, so it does not depend on their order or
    number of copies. Longer values than ``longest`` are not used as examples.
    """
    values = found.select(F.explode("found").alias("f")).select("f.kind", "f.value").where(F.length("value") <= longest)
    formats = {}
    for kind in KINDS:
        sample = values.where(F.col("kind") == kind).distinct().orderBy(F.xxhash64("value"), "value").limit(examples)
        if rows := sample.collect():
            formats[kind] = Format(r["value"] for r in rows)
    return formats


def find_credentials(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 500
) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text, one row per input row.

    ``spans`` holds kind, start and end (code points, end exclusive) and value: the matches of all
    patterns, and strings of kind ``format`` that an inferred format finds as likely as its own
    examples. They are sorted by start, then kind in the order of ``KINDS``. A NULL or empty text
    has none; without any labelled credential only the patterns count.
    """

    def scan():
        return lambda texts: (None, {"found": [find_patterns(t) for t in texts]})

    found = stored(annotate(docs, {"doc_id": id_col}, text_col, f"found {FOUND}", scan), "credentials")
    formats = learn_formats(found, examples)
    order = {kind: i for i, kind in enumerate((*KINDS, FORMAT_KIND))}

    def score():
        def spans(row: list[dict] | None) -> list[tuple]:
            out = [
                (x["kind"] or FORMAT_KIND, x["start"], x["end"], x["value"])
                for x in row or []
                if x["kind"] or any(f.accepts(x["value"]) for f in formats.values())
            ]
            return sorted(out, key=lambda s: (s[1], order[s[0]]))

        return lambda rows: (None, {"spans": [spans(r) for r in rows]})

    return annotate(found, {"doc_id": "doc_id"}, "found", f"spans {FOUND}", score)
