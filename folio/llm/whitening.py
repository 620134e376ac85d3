"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of unit variance. The centred vectors are
the rows of a ``BlockMatrix``. Its product with its own transpose is the scatter matrix,
small enough for one eigendecomposition on Spark's driver; its product with the whitening
matrix projects all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from folio.llm.texts import stored
from folio.session import scratch_path

NEGLIGIBLE = 1e-10  # of the largest eigenvalue
SCHEMA = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def entries_of(block: pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(block.column("entries")[0].as_buffer(), np.int64).reshape(-1, width)


def row_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length: ``task, number, width, n``, their ``ids``,
    ``sums`` for each dimension, and all ``entries`` as 64-bit integers."""
    kind = dict(vectors.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        held: dict[int, list[pa.RecordBatch]] = {}

        def block(width: int) -> pa.RecordBatch:
            found = pa.Table.from_batches(held.pop(width)).combine_chunks()
            entries = found["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            same = lambda value: pa.array([value], pa.int64())
            ids = found["id"].combine_chunks()
            return pa.RecordBatch.from_arrays(
                [same(task), same(number), same(width), same(len(entries)), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([entries.sum(0)], pa.list_(pa.int64())), pa.array([entries.tobytes()], pa.binary())],
                names=["task", "number", "width", "n", "ids", "sums", "entries"])

        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                some = batch if (widths == width).all() else batch.filter(pa.array(widths == width))
                while len(some):
                    room = rows - sum(map(len, held.get(width, [])))
                    held.setdefault(width, []).append(some.slice(0, room))
                    if len(some) >= room:
                        yield block(width)
                        number += 1
                    some = some.slice(room)
        for width in list(held):
            yield block(width)
            number += 1

    return vectors.mapInArrow(run, f"task long, number long, width long, n long, ids array<{kind}>, sums array<long>, entries binary")


def centred_rows(blocks: DataFrame, sums: np.ndarray, n: int, rows: int) -> DataFrame:
    """``place, matrix`` for each block: its vectors less the mean, filled up with rows of zeros.
    They are stored as plain columns and read back as matrices, without passing through Python."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            values = np.zeros((rows, width))
            values[:row.column("n")[0].as_py()] = (entries_of(row, width) * n - sums) / n
            yield pa.record_batch({"place": row.column("place"), "values": pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), values.ravel())})

    # A dense matrix (1), row by row.
    parts = {"type": 1, "numRows": rows, "numCols": width, "isTransposed": True}
    matrix = F.struct(*[(F.col("values") if f.name == "values" else F.lit(parts.get(f.name)).cast(f.dataType)).alias(f.name)
                        for f in MatrixUDT.sqlType()]).alias("matrix")
    path = scratch_path(blocks.sparkSession, "centred-rows")
    blocks.select("place", "n", "entries").mapInArrow(run, "place long, values array<double>").select("place", matrix).write.parquet(path)
    return blocks.sparkSession.read.schema(StructType([StructField("place", LongType()), StructField("matrix", MatrixUDT())])).parquet(path)


def block_matrix(blocks: DataFrame, rows: int, width: int, side: int = 1) -> BlockMatrix:
    """A block matrix of ``place, matrix``, its blocks in ``side`` columns. Spark deals a product out
    by a square grid of its blocks, so only a folded matrix is spread over all tasks."""
    at = F.struct(F.expr(f"place div {side}").alias("row"), (F.col("place") % side).alias("column"))
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks.select(at, "matrix"), rows, width, 0, 0), rows, width)


def scatter(centred: BlockMatrix, n_blocks: int) -> np.ndarray:
    """The transpose times the matrix. Its rows are split between tasks, four blocks in each: this
    argument of the method is not in its Python form."""
    turned, model = centred.transpose(), centred._java_matrix_wrapper
    product = turned._java_matrix_wrapper.call("multiply", model._java_model, math.ceil(n_blocks / 4))
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def whitening(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The first eigenvectors over the roots of their eigenvalues, as columns, and the share of the
    variance that each explains. The largest entry of an eigenvector is positive."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NEGLIGIBLE * values[-1]]
    values, vectors = values[order], vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), range(len(order))]) if order else vectors
    return vectors / np.sqrt(values), values / np.trace(covariance)


def white_rows(projected: BlockMatrix, side: int) -> DataFrame:
    """``place, white, by_row`` for each block of the product, stored as plain columns."""
    path = scratch_path(SparkSession.active(), "white-rows")
    callMLlibFunc("getMatrixBlocks", projected._java_matrix_wrapper._java_model).toDF("at", "matrix").write.parquet(path)
    at = StructType([StructField("_1", IntegerType()), StructField("_2", IntegerType())])
    stored_blocks = SparkSession.active().read.schema(StructType([StructField("at", at), StructField("matrix", MatrixUDT.sqlType())])).parquet(path)
    return stored_blocks.select((F.col("at._1").cast("long") * side + F.col("at._2")).alias("place"), F.col("matrix.values").alias("white"), F.col("matrix.isTransposed").alias("by_row"))


def white_of(block: pa.RecordBatch, kept: int, n: int) -> np.ndarray:
    values = block.column("white")[0].values.to_numpy()
    return (values.reshape(-1, kept) if block.column("by_row")[0].as_py() else values.reshape(kept, -1).T)[:n]


def together(a: tuple, b: tuple) -> tuple:
    """Row count, mean and scatter of two sets of rows as one."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def identity_error(blocks: DataFrame, kept: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            values = white_of(row, kept, row.column("n")[0].as_py())
            apart = values - values.mean(0)
            block = (len(values), values.mean(0), apart.T @ apart)
            found = block if found is None else together(found, block)
        if found is not None:
            yield pa.record_batch({"n": pa.array([found[0]]), "mean": pa.array([found[1].tobytes()]), "scatter": pa.array([found[2].tobytes()])})

    tasks = blocks.select("white", "by_row", "n").mapInArrow(run, "n long, mean binary, scatter binary")
    n, _, total = tasks.rdd.map(lambda r: (r.n, np.frombuffer(r.mean), np.frombuffer(r.scatter).reshape(kept, kept))).treeReduce(together)
    return float(np.abs(total / n - np.eye(kept)).max())


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 32, rows: int = 4096) -> DataFrame:
    """Whitened components of every vector, one row each: the id, ``component`` (from 1, by falling
    variance), ``n`` (all vectors), ``deviation`` (the sum of ``(n * entry - sum) ** 2`` over the
    dimensions, exact), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors are arrays of whole numbers, so that their sums are exact. Null vectors, those
    with null entries, and those of another length than most are left out. Components
    without variance are left out too: a single vector, or equal ones, give no rows.
    Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
    usable = given.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    blocks = stored(row_blocks(usable, rows), "vector-blocks")
    kind = dict(given.dtypes)["id"]
    found = blocks.groupBy("width").agg(F.sum("n").alias("n"), F.max("task").alias("task"), F.max("number").alias("number")).orderBy(F.desc("n"), F.desc("width")).first()
    nothing = spark.createDataFrame([], f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
    if found is None:
        return nothing
    n, width, tasks = found["n"], found["width"], found["task"] + 1
    # Every block gets a number of its own; those not taken are no blocks of the matrix.
    blocks = blocks.where(F.col("width") == width).withColumn("place", F.col("number") * tasks + F.col("task"))
    n_blocks = (found["number"] + 1) * tasks
    by_place = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    sums = np.array([r["sum"] for r in sorted(by_place)], np.int64)
    centred = centred_rows(blocks, sums, n, rows)
    to_white, explained = whitening(scatter(block_matrix(centred, rows, width), n_blocks) / n, components)
    kept = len(explained)
    if not kept:
        return nothing
    side = math.ceil(math.sqrt(n_blocks))
    diagonal = spark.sparkContext.range(side).map(lambda i: ((i, i), DenseMatrix(width, kept, to_white.ravel(order="F"))))
    projected = block_matrix(centred, rows, width, side).multiply(BlockMatrix(diagonal, width, kept))
    found = white_rows(projected, side).join(blocks.select("place", "n", "ids", "entries"), "place")
    error = identity_error(found, kept)
    middle = sums // n  # smaller numbers, so that products fit 64 bits
    rest = sums - n * middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            entries = entries_of(row, width) - middle
            size = len(entries)
            squares, mixed, last = (entries ** 2).sum(1).tolist(), (entries @ rest).tolist(), sum(r * r for r in rest.tolist())
            deviation = pa.array([n * n * s - 2 * n * m + last for s, m in zip(squares, mixed, strict=True)], pa.decimal128(38, 0))
            each = np.repeat(np.arange(size), kept)
            yield pa.RecordBatch.from_arrays(
                [row.column("ids")[0].values.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)), pa.array(np.full(size * kept, n)),
                 deviation.take(pa.array(each)), pa.array(white_of(row, kept, size).ravel()), pa.array(np.tile(explained, size)),
                 pa.array(np.full(size * kept, error))], names=[id_column, *(f.split()[0] for f in SCHEMA.split(", "))])

    return found.select("ids", "entries", "white", "by_row").mapInArrow(run, f"`{id_column}` {kind}, {SCHEMA}")
