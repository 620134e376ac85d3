"""File sources and sinks: partitioned tables, JSON, CSV and SQL dump text."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.session import scratch_path


def json_export(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines, keeping null fields as JSON null."""
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def json_import(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def csv_export(df: DataFrame, path: str) -> None:
    """Write one CSV folder with a header row; quotes, commas and line breaks are escaped."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def csv_import(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def utc_day(epoch_seconds: F.Column) -> F.Column:
    """The UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def with_day(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Add ``day``, the UTC calendar date of an epoch-seconds column."""
    return df.withColumn("day", utc_day(F.col(column)))


COMPLETE = "complete"  # names the tables of a finished snapshot; written after all of them


def write_snapshot(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table of a new snapshot to its own folder under ``folder``.

    Parquet has no multi-table transaction. The list of tables is written last, and
    ``read_snapshot`` refuses a folder without it, so nothing of a failed run is ever
    used. Inputs and earlier snapshots are never overwritten.
    """
    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")

    with ThreadPoolExecutor(4) as pool:  # small tables do not wait for each other
        list(pool.map(write, tables))
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(name,) for name in tables], "name string").write.json(f"{folder.rstrip('/')}/{COMPLETE}")


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of a finished snapshot by name; an error if it was never finished."""
    folder = folder.rstrip("/")
    names = [r["name"] for r in spark.read.schema("name string").json(f"{folder}/{COMPLETE}").collect()]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def saved(spark: SparkSession, tables: dict[str, DataFrame], job: str, target: str | None = None) -> dict[str, DataFrame]:
    """Write what a job changes and return it as stored: below ``target``, or in a new
    folder named after ``job`` under the shared checkpoint folder."""
    folder = target or scratch_path(spark, job)
    write_snapshot(tables, folder)
    return read_snapshot(spark, folder)


def by_day(df: DataFrame, files_per_day: int = 1, spread: str | None = None) -> DataFrame:
    """Shuffle rows so each day goes to ``files_per_day`` tasks (hashing ``spread``).

    Without it every task would write a file for every day it holds; with it a
    day's rows form ``files_per_day`` files. Raise ``files_per_day`` when a day
    holds more than one task should write.
    """
    if files_per_day <= 1 or spread is None:
        return df.repartition(F.col("day"))
    return df.repartition(F.col("day"), F.pmod(F.xxhash64(spread), F.lit(files_per_day)))


def table_write(df: DataFrame, target: str, mode: str = "append", day_from: str = "created_at",
                files_per_day: int = 1, spread: str | None = "id") -> None:
    """Write rows under ``target`` partitioned by ``day`` (the UTC date of ``day_from``).

    ``append`` adds to the rows already there; ``overwrite`` replaces the table.
    """
    by_day(with_day(df, day_from), files_per_day, spread).write.mode(mode).partitionBy("day").parquet(target)


def table_read(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared schema plus ``day``."""
    from pyspark.sql.types import DateType, StructField
    full = StructType(list(schema.fields) + [StructField("day", DateType(), True)])
    return spark.read.schema(full).parquet(target)


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def append_new(spark: SparkSession, rows: DataFrame, target: str, key: str, schema: StructType,
               day_from: str = "created_at") -> None:
    """Append only rows whose ``key`` is not in the target yet, so a re-run (or a run on
    input that adds rows) leaves one copy of each row."""
    if folder_exists(spark, target):
        existing = table_read(spark, target, schema).select(key)
        rows = rows.join(existing, key, "left_anti")
    table_write(rows, target, "append", day_from)


def seed_json_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records given as one JSON array of objects, matched to columns by exact key name.

    Absent keys and JSON nulls become null; unknown keys are ignored. A single
    JSON array cannot be split, so one task reads each file.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
