"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, runs one operator with its standard
parameters over the whole table, and returns one row per document or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    context_tree,
    decontaminate,
    fingerprints,
    language,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    vector_codes,
)
from ledgerlake.llm.common import fold
from ledgerlake.sources.tables import read_table

SHARDS = 8
HELD_OUT_FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(folds: int = HELD_OUT_FOLDS) -> Column:
    return fold(F.col("doc_id"), folds) == 0


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the verdict."""
    found = decontaminate.find_windows(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document among eight equal ones, and where it would be among nine."""
    return sharding.assign_shards(documents(spark, data_dir), [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language.predict(docs, F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under the language model, beside that of its words alone."""
    return context_tree.score(documents(spark, data_dir), held_out(10))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in each document, with the notices found."""
    docs = documents(spark, data_dir)
    found = licenses.find_licenses(docs, licenses.train(docs))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of which document lie where in the training sequences."""
    return packing.pack(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by form, a digest of the plain forms, and all spans."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), secret_scan.common_words(docs)).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"), listed("found").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = quality.train(docs.where(~held_out()), read_table(spark, data_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.score(docs, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprint of each document, compared with an edited copy and with the next document."""
    return fingerprints.compare_with_edited(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, so that every source gives its share."""
    return mixing.mix(documents(spark, data_dir).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of each embedding, with its error and that of all vectors of its label."""
    coded, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error",
                        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))
