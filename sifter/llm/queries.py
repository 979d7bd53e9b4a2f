"""The corpus operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.credentials import FORMAT_KIND, KINDS, find_credentials
from sifter.llm.decontamination import find_test_items
from sifter.llm.divergence import DOCUMENT_COUNTS, document_features, judge, language_references
from sifter.llm.filter_audit import audit_filters
from sifter.llm.lexical_search import search
from sifter.llm.line_chunks import remove_repeated_chunks
from sifter.llm.line_quality import score_documents
from sifter.llm.packing import pack_documents
from sifter.llm.sentence_pieces import decode_ids, encode_texts
from sifter.llm.simhash import near_duplicates
from sifter.llm.tables import stored
from sifter.llm.token_counts import count_tokens
from sifter.llm.url_filter import judge_urls

# Environment variable with the folder of tokenizer files.
TOKENIZERS = "TOKENIZER_DIR"
TOKEN_LIMIT = 512

# Host and path starts with a fixed verdict; the longest one that fits a page decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ[TOKENIZERS], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules.

    The features of all texts are stored once: the language references are averages over them.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    narrow = F.struct("row.doc_id", "row.lang").alias("row")
    features = document_features(docs)
    features = stored(features.select(narrow, *features.columns[1:]), "features")
    verdicts = judge(features, language_references(features))
    return verdicts.select(
        "row.doc_id", *DOCUMENT_COUNTS, "base_failed", "kept", "class_distance", "common_distance"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(_table(spark, folder, "documents"), byte_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of up to 1024 tokens, with a checksum of their ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), byte_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside passages of test items and which items they come from."""
    found = find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern and the positions of all finds."""
    found = find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != FORMAT_KIND)
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, site rule and verdict for the address of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    verdicts = judge_urls(pages, SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line chunks that an earlier document already has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "text", "removed_lines")


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = score_documents(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels").where(~held_out)
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per source, in every order in which they can run."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text they decode to."""
    model = os.path.join(os.environ[TOKENIZERS], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most words with each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
