"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes its result
as Parquet in the session's shared folder. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.llm import languages, packing, passages, quality, simhash
from regwatch.llm.storage import stored

#: Share of a text's n-grams that its language must know; prose has over half.
LEAST_KNOWN = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    Where no document is labelled, all stay.
    """
    filters = languages.fit(docs)
    if not filters.names:
        return docs
    return languages.predict(docs, filters).where(F.col("score") >= LEAST_KNOWN).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects, null and empty texts among them."""
    return quality.ledger(docs).where(quality.passes("v1")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Different texts that share an id count as different documents; of rows that
    share both one stays. Rows without an id cannot be told apart and all stay.
    """
    first = simhash.representatives(docs.where("doc_id is not null"), shingle=3, radius=2)
    key = ["doc_id", "text_hash"]
    kept = docs.withColumn("text_hash", F.xxhash64("text")).join(first, key, "left_semi").dropDuplicates(key)
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 200-byte passages that stand elsewhere too; a character cut in half goes as a whole."""
    cut = passages.remove_repeats(docs, passage=200, characters=True)
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string"))
    return cut.withColumn("text", text).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining texts and pack them into sequences of 4,096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
