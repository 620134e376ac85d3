"""Turns the ``documents`` table into shards of training data.

Each stage takes the documents that the one before it kept, as ``(spark, docs, sf_dir)``,
and is written to the shared checkpoint folder before the next one reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import contamination, fingerprints, jobs, language, mixing, sharding
from folio.llm.texts import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter. The others get
    the predicted language as ``lang``."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")  # so that no name clashes
    found = language.predict(docs, language.train(docs), [row]).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: three-word shingles, at most
    three differing bits."""
    return fingerprints.keep_one(docs, width=3, reach=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return contamination.without_contaminated(docs, jobs.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    spare = max(docs.columns, key=len) + "_"  # the mixture has a column "mix" of its own
    mixed = mixing.repeat_rows(mixing.mix(docs.withColumnRenamed("mix", spare)))
    return mixed.withColumnRenamed(spare, "mix").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into eight shards of equal row counts."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
