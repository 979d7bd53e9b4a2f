"""From raw documents to packed training sequences, in stages that each store their result.

Each stage is a function of (session, documents, folder of the tables) that returns documents with
the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.decontamination import find_test_items
from sifter.llm.divergence import document_features, judge, language_references, passing_rows
from sifter.llm.line_chunks import remove_repeated_chunks
from sifter.llm.packing import pack_documents
from sifter.llm.queries import byte_vocabulary
from sifter.llm.simhash import one_per_group
from sifter.llm.tables import stored


def passing_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, judged by the averages of ``docs`` itself."""
    features = document_features(docs)
    return passing_rows(judge(features, stored(language_references(features), "references")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line chunks that an earlier one has; those with nothing else go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(True), *others).alias("others"))
    cut = remove_repeated_chunks(rows)
    changed = F.col("removed_lines") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))

    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        kept = F.col("others")[name]
        return F.when(changed, F.length("text")).otherwise(kept).alias(name) if name == "n_chars" else kept.alias(name)

    return left.select(*map(column, docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs, shingle_words=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = find_test_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), {"row": "row"})
    return found.where(F.size("spans") == 0).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of up to 1024 tokens."""
    return pack_documents(docs, byte_vocabulary())


STAGES = [
    ("quality rules", passing_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
