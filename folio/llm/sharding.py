"""Uniform shuffling of a corpus into shards of exact sizes.

A plain ``order by rand()`` sorts everything at once, and hashing rows to shards gives
uneven shards. Here the rows are first dealt into partitions by a hash. How many rows
each partition sends to each part of each shard is drawn beforehand from the
hypergeometric distribution, just as a shuffled deck would deal them out; then every
partition is permuted by itself, cut by those numbers, exchanged, and permuted again
where it arrives. Every order of the corpus is equally likely, and shard sizes differ
by one row at most.

The work on rows uses DataFrame functions only. The driver holds one count for each
partition and the table of drawn numbers, whatever the size of the corpus.
"""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw(rng: Random, marked: int, others: int, taken: int) -> int:
    """How many of ``taken`` balls are marked, drawn without putting back (hypergeometric).

    Weights follow from their ratios outward from the likeliest value, over all values
    within 12 standard deviations; beyond them a double has no weight left.
    """
    total = marked + others
    low, high = max(0, taken - others), min(marked, taken)
    if low == high:
        return low
    p = marked / total
    spread = 12 * (taken * p * (1 - p) * (total - taken) / max(total - 1, 1)) ** 0.5 + 12
    low, high = max(low, int(taken * p - spread)), min(high, int(taken * p + spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((marked - k) * (taken - k) / ((k + 1) * (others - taken + k + 1)))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def even(total: int, into: int) -> list[int]:
    """``into`` numbers that sum to ``total`` and differ by one at most."""
    return [total // into + (i < total % into) for i in range(into)]


def deal(sizes: list[int], cells: list[int], rng: Random) -> list[list[int]]:
    """Rows that each partition (of ``sizes``) sends to each cell; cells fill up exactly."""
    left, matrix = list(cells), []
    for size in sizes:
        room, row = sum(left), []
        for capacity in left:
            n = draw(rng, capacity, room - capacity, size - sum(row)) if size else 0
            room -= capacity
            row.append(n)
        left = [c - n for c, n in zip(left, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 11, partitions: int = 96,
                        cells_per_shard: int = 12) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``,
    the row's place in its shard, gapless from 0.

    The result depends on the rows and ``seed`` alone, not on how the table is stored.
    Rows that are equal in all columns are interchangeable, so ties change nothing.
    Fewer rows than shards leave some shards empty. Columns called ``shard`` or ``slot``
    are replaced. For larger tables raise ``partitions`` and ``cells_per_shard``, so
    that one partition and one cell fit a task.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    places = lambda salt: F.xxhash64(F.lit(seed + salt), *columns)
    rows = docs.select(F.struct(*columns).alias("row"), places(0).alias("first"), places(1).alias("second"))
    rows = rows.withColumn("partition", F.pmod(places_of("first"), F.lit(partitions)).cast("int"))
    counts = {r["partition"]: r["n"] for r in rows.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = [counts.get(i, 0) for i in range(partitions)]
    cells = [n for of_shard in even(sum(sizes), shards) for n in even(of_shard, cells_per_shard)]
    matrix = deal(sizes, cells, Random(seed))

    numbers = lambda values: "array(" + ",".join(f"{v}L" for v in values) + ")"
    sent = docs.sparkSession.sql("select * from values " + ",".join(
        f"({i}, {numbers(np.cumsum(row).tolist())})" for i, row in enumerate(matrix)) + " as t(partition, upto)")
    within = F.row_number().over(Window.partitionBy("partition").orderBy("first", "second"))
    dealt = (rows.withColumn("turn", within).join(F.broadcast(sent), "partition")  # one row for each partition
             .withColumn("cell", F.expr("size(filter(upto, x -> x < turn))")))
    begins = [sum(cells[i - i % cells_per_shard:i]) for i in range(len(cells))]
    slot = (F.row_number().over(Window.partitionBy("cell").orderBy("second", "first"))
            + F.element_at(F.expr(numbers(begins)), F.col("cell") + 1) - 1)
    return dealt.select(*[F.col("row")[c].alias(c) for c in columns],
                        F.floor(F.col("cell") / cells_per_shard).cast("int").alias("shard"), slot.cast("long").alias("slot"))


def places_of(column: str):
    """Bits of a hash other than the leading ones that sort it."""
    return F.shiftrightunsigned(F.xxhash64(F.col(column)), 20)
