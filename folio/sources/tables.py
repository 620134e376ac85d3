"""Reading the shop's tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All stored rows of one table, typed by its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def once_per_id(rows: DataFrame) -> DataFrame:
    """One row of each ``id``.

    Rows are dealt out by id first. Otherwise each reading task would sort all of its rows before
    that, and a well compressed file can hold very many.
    """
    return rows.repartition("id").dropDuplicates(["id"])


class Tables:
    """Lazy accessor: ``Tables(spark, dir).products`` reads ``products`` once per access."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
