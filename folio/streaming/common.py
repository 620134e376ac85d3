"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files read as streams under the declared schema.
Stateful results are written with ``changes_writer``: each micro-batch appends
the keys it changed, tagged with its batch id, into a folder partitioned by
batch id. A replayed batch (after a restart) overwrites its own partition, so
the output is exactly-once; ``latest_state`` reads the newest value per key.
Only changed keys are written per batch, never the whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.schemas import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch saves what it changed instead of whole state files, and writing a key doesn't
# look it up first just to count the keys.
ROCKSDB_OPTIONS = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                   "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def use_large_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    for option, value in ROCKSDB_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def stream_table(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of files of one shop table, read as a stream in file order.

    Tasks of a micro-batch share its files, so a large table should come in several per batch.
    """
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def changes_writer(out_dir: str):
    """foreachBatch sink: append the batch's rows under ``batch_id=<id>``, replacing that
    partition if the batch runs again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))
    return write


def latest_state(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The newest row per key written by ``changes_writer``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(out_dir)
    newest = df.groupBy(*keys).agg(F.max("batch_id").alias("__b"))
    return df.join(newest, keys).where(F.col("batch_id") == F.col("__b")).drop("__b", "batch_id")


class RunningState:
    """What a stream knows about each key, written as changes and merged as it goes on.

    ``write`` is a foreachBatch sink: each batch's rows go to a folder of their own, which a
    replayed batch replaces. After every ``merge_every`` batches, all changes so far are merged
    into one table of the state, so reading it costs as much as its keys and the few batches
    since then, not the whole history. Rows hold the newest values of their ``keys``, or, with
    ``added``, amounts by which those columns change.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], added: list[str] | None = None, merge_every: int = 20):
        self.spark, self.folder, self.keys, self.added, self.merge_every = spark, folder.rstrip("/"), keys, added, merge_every

    def _numbers(self, kind: str) -> list[int]:
        """Batches with a finished folder of ``kind``."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.folder}/{kind}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(n) for n in names if n.isdigit() and files.exists(hadoop.Path(f"{self.folder}/{kind}/{n}/_SUCCESS")))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.added:
            batch = batch.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.added])
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.folder}/changes/{batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.read(batch_id).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.folder}/merged/{batch_id}")

    def read(self, upto: int | None = None) -> DataFrame:
        """One row per key: the state after batch ``upto``, by default the latest."""
        within = lambda kind: [n for n in self._numbers(kind) if upto is None or n <= upto]
        merged = [n for n in within("merged") if n != upto][-1:]
        later = [n for n in within("changes") if not merged or n > merged[0]]
        rows = self.spark.read.parquet(*[f"{self.folder}/merged/{n}" for n in merged], *[f"{self.folder}/changes/{n}" for n in later])
        if self.added:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.added])
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select(*self.keys, "newest.*")


def run_available(query_builder, checkpoint: str, out_dir: str, output_mode: str = "update",
                  name: str | None = None, state_partitions: int | None = None, sink=None) -> None:
    """Run a stream over everything available now and stop; resumes from ``checkpoint``.

    Batches go to ``sink``, or to ``changes_writer(out_dir)``.

    ``state_partitions`` sets the number of shuffle (and state store) partitions while
    the query runs. A stateful query records it at its first start and keeps it on
    every restart, so it should match the expected state size, not the session default.
    """
    spark = query_builder.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        writer = (query_builder.writeStream.outputMode(output_mode).foreachBatch(sink or changes_writer(out_dir))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        if name:
            writer = writer.queryName(name)
        query = writer.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        spark.conf.set(key, previous)
