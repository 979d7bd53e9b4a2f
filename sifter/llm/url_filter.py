"""Judge URLs by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL. A term counts
only where it stands alone, between characters that are not letters or digits, so ``bet`` is not
found in ``alphabet``. One strict term rejects the URL, and so do several different soft ones.
Site rules come first: the longest rule that fits a URL decides it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
from pyspark.sql import DataFrame

from sifter.llm.batches import annotate

STRICT_TERMS = (
    "casino", "cialis", "escort", "hentai", "malware", "phishing", "porn", "porno", "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cheap", "crack", "dating", "deal", "deals",
    "farm", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans", "nude", "pharmacy", "pill", "pills",
    "poker", "sex", "sexy", "slots", "spam", "track", "tracker", "win", "x",
)


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return lower_ascii(host), slash + path


class UrlJudge:
    """Applies site rules, then the vocabulary."""

    def __init__(self, rules: Mapping[str, str], strict: Sequence[str], soft: Sequence[str], soft_limit: int):
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in sorted(rules.items(), key=lambda r: -len(r[0])):
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule, verdict))
        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term, (term, False))
        for term in strict:
            self.terms.add_word(term, (term, True))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        best, labels = None, host
        while labels:
            for start, rule, verdict in self.rules.get(labels, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            labels = labels.partition(".")[2]
        return best

    def terms_in(self, url: str) -> tuple[set[str], set[str]]:
        """The different strict and soft terms that stand alone in the URL."""
        url, strict, soft = lower_ascii(url), set(), set()
        if len(self.terms):
            for last, (term, is_strict) in self.terms.iter(url):
                first = last - len(term) + 1
                if not (url[first - 1 : first].isalnum() or url[last + 1 : last + 2].isalnum()):
                    (strict if is_strict else soft).add(term)
        return strict, soft

    def __call__(self, urls: list[str | None]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("host", "path", "rule", "strict_terms", "soft_terms", "verdict")}
        for url in urls:
            host, path = split_url(url)
            strict, soft = self.terms_in(url or "")
            rule = self.rule(host, path)
            bad = bool(strict) or len(soft) >= self.soft_limit
            row = host, path, rule and rule[0], sorted(strict), sorted(soft), rule[1] if rule else "block" if bad else "allow"
            for values, value in zip(out.values(), row, strict=True):
                values.append(value)
        return out


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``.

    ``rules`` maps a host and path start, such as ``example.com/news/``, to ``allow`` or
    ``block``; a rule also holds for subdomains. A NULL URL, or one without ``://``, has an empty
    host and path, fits no rule and is judged by its terms alone. One row per input row.
    """
    outputs = (
        "host string, path string, rule string, strict_terms array<string>, soft_terms array<string>, verdict string"
    )

    def start():
        judge = UrlJudge(rules, strict_terms, soft_terms, soft_limit)
        return lambda urls: (None, judge(urls))

    return annotate(pages, {"page_id": id_col}, url_col, outputs, start)
