"""Documents and their token counts from flat token files.

Such files hold nothing but ids, one after the other, with an id that ends each document:
no index, no lengths. They are cut into blocks anywhere. Each block is searched for the
end id by one vectorised comparison; a prefix scan over the blocks then carries the last
end before each of them on, which stitches documents across block and file borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.texts import stored


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block: int = 1 << 20) -> DataFrame:
    """One row per document in the files of ``folder``, taken in order of their names as one
    stream: ``file`` and ``number`` (where it ends, counted from 0 in each file), ``start``
    (ids before it in the stream) and ``n_tokens`` with the end id.

    Ids are little-endian and ``width`` bytes wide. Ids after the last end are a document
    that is not finished; its ``number`` is null. Empty files and folders give no rows.
    Files are read whole, so they must be below 2 GB each; ``block`` ids are searched at once.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), f"<u{width}")
                for number, at in enumerate(range(0, len(ids), block)):
                    ends = np.flatnonzero(ids[at:at + block] == end_id) + 1
                    yield pa.record_batch({"path": pa.array([path.as_py()]), "block": pa.array([number]), "n": pa.array([min(block, len(ids) - at)]),
                                           "ends": pa.array([ends.astype(np.int32)], pa.list_(pa.int32()))})

    blocks = stored(files.mapInArrow(scan, "path string, block long, n long, ends array<int>"), "separators")
    # One short row for each block: ids and documents before it, and the last end before it.
    order = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (blocks.select("path", "block", "n", F.size("ends").alias("docs"), F.try_element_at("ends", F.lit(-1)).alias("last"))
            .withColumn("ids_before", F.coalesce(F.sum("n").over(order), F.lit(0)))
            .withColumn("since", F.coalesce(F.last(F.col("ids_before") + F.col("last"), ignorenulls=True).over(order), F.lit(0)))
            .withColumn("docs_before", F.coalesce(F.sum("docs").over(in_file), F.lit(0))))
    ends = (blocks.select("path", "block", F.posexplode("ends").alias("i", "end"), "ends")
            .select("path", "block", "i", "end", F.when(F.col("i") > 0, F.element_at("ends", F.greatest("i", F.lit(1)))).alias("previous")))
    start = F.coalesce(F.col("ids_before") + F.col("previous"), F.col("since"))
    found = ends.join(sums, ["path", "block"]).select(
        F.col("path").alias("file"), (F.col("docs_before") + F.col("i")).alias("number"), start.alias("start"),
        (F.col("ids_before") + F.col("end") - start).alias("n_tokens"))
    rest = sums.agg(F.max_by("path", F.struct("path", "block")).alias("file"), F.sum("n").alias("total"),
                    F.max(F.coalesce(F.col("ids_before") + F.col("last"), F.lit(0))).alias("start"))
    return found.unionByName(rest.where("total > start").select("file", F.lit(None).cast("long").alias("number"), "start", (F.col("total") - F.col("start")).alias("n_tokens")))
