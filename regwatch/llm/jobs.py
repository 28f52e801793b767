"""Jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.llm import byte_pairs, language_model, languages, lines, packing, passages, quality, sharding, simhash, token_files, vectors


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack(documents(spark, root))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    judged = quality.ledger(documents(spark, root).select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{name}" for name in quality.MEASURES],
                         (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"),
                         F.col("quality.failed").alias("failed_rules"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, with shards of nearly equal bytes."""
    docs = documents(spark, root).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and return what they hold for each document."""
    path = token_files.token_path(spark)
    token_files.write_tokens(documents(spark, root), path)
    ids = token_files.read_tokens(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(documents(spark, root), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    coded = byte_pairs.decode(byte_pairs.encode(documents(spark, root)))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document; a third of them, by id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, root)
    filters = languages.fit(docs.where(~held_out))
    return languages.predict(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the 200-byte passages that stand elsewhere too."""
    cut = passages.remove_repeats(documents(spark, root).select("doc_id", "text"), passage=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x.end - x.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of each document's text; a seventh of them, by id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, root).select("doc_id", "text")
    scores = language_model.score(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """How many near copies each embedding has, and the group that they form."""
    return vectors.near_copies(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.95)


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the lines that ten or more documents hold."""
    kept = lines.drop_common_lines(documents(spark, root).select("doc_id", "text"), documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
