"""Document quality rules from distribution divergence.

Two histograms describe a document: how its characters fall into classes, and how often it uses
the most common words of each known language. Both are compared with the average histograms of
the corpus per language by Jensen-Shannon distance (0: equal, 1: disjoint). Prose stays close to
its language; symbol noise, shouting, tables and word lists do not. Histograms of short texts are
mostly chance, so each test has a minimum length below which it passes everything.

Everything here is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.operators.relational import attach_scalars

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# The eight most common words of everyday prose, per language.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se"),
}

# Character classes beside white space and, for all the rest, lower-case letters.
CLASSES = {
    "upper": r"[A-Z]",
    "digit": r"[0-9]",
    "stop": r"[.,;:?'\"()-]",
    "symbol": r"[^A-Za-z0-9\x00-\x20.,;:?'\"()\x7F-\x{10FFFF}-]",
    "beyond_ascii": r"[^\x00-\x7F]",
}
DOCUMENT_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _vocabulary(common_words: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({w for words in common_words.values() for w in words})


def _repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside 8-word windows that occur twice or more in the text.

    Hashes of two, four and eight consecutive words are built from one another. Texts without a
    repeated window, the usual case, stop after a distinct count; the others sort their windows
    to find the repeated positions.
    """

    def doubled(name: str, step: int) -> Column:
        ahead = F.slice(name, F.lit(step + 1), F.greatest(F.size(name) - step, F.lit(0)))
        behind = F.slice(name, F.lit(1), F.greatest(F.size(name) - step, F.lit(0)))
        return F.zip_with(behind, ahead, lambda a, b: F.xxhash64(a, b))

    long = df.withColumn("_h", F.when(F.size("_words") > WINDOW_WORDS, F.transform("_words", lambda w: F.xxhash64(w))))
    for step in (1, 2, 4):
        long = long.withColumn("_h", doubled("_h", step))
    long = long.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_h")) < F.size("_h"),
            F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    beside = lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k)["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: beside(x, k - 1) | beside(x, k + 1))
    long = long.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    whole = F.lit(WINDOW_WORDS)
    covered = F.transform("_starts", lambda s, k: F.least(whole, F.coalesce(F.get("_starts", k + 1) - s, whole)))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return long.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop("_h", "_sorted", "_starts")


def document_features(
    docs: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS, text_col: str = "text"
) -> DataFrame:
    """Counts and histograms of every whole text; the input row is kept in column ``row``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``n_chars``, and two arrays of shares: ``classes`` (upper case, digits,
    stops, symbols, beyond ASCII, white space, the rest) and ``common`` (each common word in
    alphabetical order, then all other words). A NULL text counts as empty.
    """
    vocabulary = _vocabulary(common_words)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", WHITE_SPACE), ""))
    rows = _repeat_words(rows)
    rows = rows.withColumns({
        "_rare": F.regexp_replace("_text", r"[a-z\x20\x09-\x0D]+", ""),
        "_common": F.filter("_words", lambda w: w.isin(vocabulary)),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_chars": F.length("_text").cast("bigint"),
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
    })
    rows = rows.withColumns({
        "_counts": F.array(*[F.regexp_count("_rare", F.lit(p)).cast("bigint") for p in CLASSES.values()], F.col("n_chars") - F.col("word_chars")),
        "_present": F.array_distinct("_common"),
        "n_symbols": F.regexp_count("_rare", F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    })
    uses = F.transform(
        F.array(*map(F.lit, vocabulary)),
        lambda w: F.when(
            F.array_contains("_present", w), F.size("_common") - F.size(F.array_remove("_common", w))
        ).otherwise(0),
    )
    shares = lambda counts, total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))
    listed = F.aggregate("_counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return rows.select(
        "row", *DOCUMENT_COUNTS, "n_chars",
        shares(F.concat("_counts", F.array(F.col("n_chars") - listed)), F.col("n_chars")).alias("classes"),
        shares(F.concat(uses, F.array(F.size("_words") - F.size("_common"))), F.col("n_words")).alias("common"),
    )


def language_references(
    features: DataFrame,
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    min_words: int = 50,
    lang_col: str = "lang",
) -> DataFrame:
    """Average histograms per language over all documents of at least ``min_words`` words.

    Only the languages of ``common_words`` get a row, so the result has at most that many rows.
    """
    long = F.col("n_words") >= min_words
    mean = lambda name, n: F.array(*[F.avg(F.when(long, F.get(name, F.lit(i)))) for i in range(n)]).alias(name)
    return (
        features.where(F.col("row")[lang_col].isin(list(common_words)))
        .groupBy(F.col("row")[lang_col].alias("lang"))
        .agg(mean("classes", len(CLASSES) + 2), mean("common", len(_vocabulary(common_words)) + 1))
        .where(F.get("classes", F.lit(0)).isNotNull())
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares of equal length."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(
    features: DataFrame,
    references: DataFrame,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    class_min_chars: int = 200,
    max_class_distance: float = 0.3,
    common_min_words: int = 50,
    max_common_ratio: float = 0.85,
) -> DataFrame:
    """Adds ``base_failed``, ``class_distance``, ``common_distance`` and ``kept`` to ``features``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated_percent`` percent of repeated words. The distances are those to the closest
    reference, NULL below ``class_min_chars`` characters or ``common_min_words`` words, or
    without any reference. ``kept`` is true for texts that pass the base rules and exceed
    neither limit. Common words are a small part of any prose, so even a text without them is not
    far from a reference. Its distance is therefore the measure: a text fails if it is more than
    ``max_common_ratio`` times as far from every reference as a text without common words. Prose in a
    language whose common words are not counted fails too. Equal texts are judged alike; an empty table gives an empty result. To filter
    on a verdict, use :func:`passing_rows`, or store the result first.
    """
    # The histogram of a text without common words: all its words are others.
    without = F.transform("common", lambda _, i: F.when(i == F.size("common") - 1, 1.0).otherwise(0.0))
    limit = (max_common_ratio * js_distance(without, F.col("common"))).alias("limit")
    known = references.agg(F.collect_list(F.struct("classes", "common", limit)).alias("_references"))
    distances = lambda name: F.transform("_references", lambda r: js_distance(F.col(name), r[name]))
    judged = attach_scalars(features, known).withColumn("_common", distances("common")).withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        "class_distance": F.when(F.col("n_chars") >= class_min_chars, F.array_min(distances("classes"))),
        "common_distance": F.when(F.col("n_words") >= common_min_words, F.array_min("_common")),
    })
    near = F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
    usual = F.exists(F.zip_with("_common", "_references", lambda d, r: d <= r["limit"]), lambda x: x)
    kept = ~F.col("base_failed") & near & (F.col("common_distance").isNull() | usual)
    return judged.withColumn("kept", kept).drop("_references", "_common")


def passing_rows(judged: DataFrame) -> DataFrame:
    """The input rows that were kept.

    The row number is always true in the condition. It stops Spark from moving the condition
    below the features, where every step would be computed again for each of its uses.
    """
    numbered = judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")
