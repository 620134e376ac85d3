"""Corpus jobs: ``(spark, tables_dir) -> DataFrame`` over the ``documents`` table, each
with the settings used in production."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (contamination, fingerprints, language, lines, mixing, scoring, sharding, substrings, token_archive,
                       web_archive, whitening)
from folio.session import scratch_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def fold(n: int):
    """A fixed split of the documents into ``n`` folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. Fold 1 of 3 is held out of training."""
    docs = documents(spark, tables_dir)
    model = language.train(docs.where(fold(3) != 1))
    return language.predict(docs, model, [(fold(3) == 1).alias("held_out")]).select("doc_id", "held_out", "lang_pred", "score")


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mixing.mix(documents(spark, tables_dir))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages of 100 bytes leaves of every document."""
    cut = substrings.without_repeats(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into a compressed token archive and read their ids back."""
    folder = scratch_path(spark, "token-archive")
    token_archive.write_archive(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_archive.read_archive(spark, folder)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return fingerprints.near_duplicates(documents(spark, tables_dir))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents, with their texts, into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents(spark, tables_dir)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under the subword lattice. Fold 2 of 7 is
    held out of training."""
    scored = scoring.scores(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, the measures they rest on, and what is left of
    every text without boilerplate."""
    return lines.quality(documents(spark, tables_dir)).select(
        "doc_id", *lines.MEASURES, "base_failed", "kept", "n_left", F.sha2("text", 256).alias("left_sha256"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    found = contamination.contamination(documents(spark, tables_dir), benchmark(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives and read their records back through the merged index."""
    folder = scratch_path(spark, "web-archive")
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    web_archive.write_archive(pages, folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return web_archive.read_archive(spark, folder).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, taken as fixed-point numbers."""
    finite = F.forall("embedding", lambda c: F.abs(c) < float("inf"))
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").where(finite)
    fixed = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("fixed"))
    white = whitening.whiten(fixed, "vec_id", "fixed", 32)
    return white.withColumn("deviation", F.col("deviation").cast("long"))
