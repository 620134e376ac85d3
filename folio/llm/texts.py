"""Access to whole document texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from folio.session import scratch_path


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts (one more entry
    than texts). A null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def parts(batches: Iterator[pa.RecordBatch], column: str = "text",
          most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds at most ``most`` bytes of ``column``,
    or a single row: memory then follows the longest text, not the batch size."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts lineage, does the work once for several readers, and gives Spark the true
    size of the table, by which it decides between a broadcast and a shuffled join.

    Parquet keeps at least 100 rows in memory before it looks at their size. For rows of
    several MB, ``group_rows`` says how many to write, and to read, at a time. Their columns
    then have no statistics: a writer would keep the least and greatest value of every group,
    here the rows themselves, until its file is complete.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows).option("parquet.column.statistics.enabled", False)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
