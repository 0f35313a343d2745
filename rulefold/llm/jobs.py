"""Ready jobs over the corpus tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm import (benchmark_passages, language_id, license_scan, near_duplicates, nearest_neighbours, packing,
                          quality_rules, repeated_spans, sharding, source_mixing, toxicity, vector_codes, whitening)
from rulefold.llm.sampling import fold
from rulefold.sources.tables import read_table

SHARDS = 40


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, for tempered shares of source, language and topic."""
    docs = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "source", "lang", "mixing.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a check sum of those that stay."""
    cut = repeated_spans.remove_repeats(read_table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; one fold of five is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id") != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document mentions, and where its fixed phrases stand."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("licenses.phrases", lambda p: p["start"].cast("bigint"))
    fixed = F.transform("licenses.phrases", lambda p: p["label"])
    every = F.concat(fixed, F.transform("licenses.detections", lambda p: p["label"]))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "licenses.n_words", F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(fixed).alias("base_labels"), listed(every).alias("labels"), "licenses.score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 equal shards, and its shard if there were 41."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of up to 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, folder, "documents"), path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of five is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(fold("doc_id") != 0))
    found = language_id.identify_language(docs.drop("lang"), model)
    return found.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "language.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.fit_line_model(docs, read_table(spark, folder, "labels"))
    return quality_rules.quality_rules(docs, model).select("doc_id", "quality.*")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this costs it and all rows of its label."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and a check sum of the items they are from."""
    found = benchmark_passages.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hits = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("bigint"), lambda n, r: n + r["ends"] - r["starts"])
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("longest") > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 uncorrelated coordinates of every embedding, one row for each, with the share of variance explained."""
    rows = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(rows)
    white = whitening.whiten(rows, model)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(white)).alias("identity_error"))
