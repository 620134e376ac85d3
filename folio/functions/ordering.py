"""Positions, pages and bounded rankings.

Positions over a whole ordered table are computed without a single-partition
window: the table is range-sorted and stored once, each stored partition's rows are
counted, and each row's position is its partition's offset plus its place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be a total order).

    Counting and numbering read the same stored rows: a second sort may cut the
    partitions elsewhere, and the offsets would no longer fit.
    """
    ordered = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("__part", F.shiftright("__mid", _PART_BITS))
    # One row per partition: bounded by the partition count, so the window is small.
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__mid").alias("__first"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
            .withColumn(name, F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1)
            .drop("__mid", "__part", "__offset", "__first"))


def page_bounds(limit: int | None, page: int | None, default_limit: int = 20) -> tuple[int, int]:
    """The shop's defaults: a missing page or one below 1 is 1; a negative limit is the default."""
    if page is None or page < 1:
        page = 1
    if limit is None or limit < 0:
        limit = default_limit
    return limit, page


def paginate(df: DataFrame, order: list[Column], limit: int | None = 20, page: int | None = 1,
             name: str = "position", position_type: str = "int") -> DataFrame:
    """Rows (page-1)*limit+1 .. page*limit of ``df`` in ``order``, with their position.

    Planned as a top-k with an offset, so only ``page*limit`` rows per task are kept.
    """
    limit, page = page_bounds(limit, page)
    offset = (page - 1) * limit
    if limit == 0:
        return df.limit(0).withColumn(name, F.lit(None).cast(position_type))
    cut = df.orderBy(*order).offset(offset).limit(limit)
    # At most ``limit`` rows remain, so a global window here is bounded.
    w = Window.orderBy(*order)
    return cut.withColumn(name, (F.row_number().over(w) + F.lit(offset)).cast(position_type))


def ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def stable_hash_order(seed: int, key: str) -> Column:
    """A repeatable pseudo-random order over ``key`` for a seed."""
    return F.xxhash64(F.lit(seed), F.col(key))


def running_sum(df: DataFrame, keys: list[str] | str, order: str, value: Column, name: str,
                inclusive: bool = False, block: int = 1 << 20, kind: str = "long") -> DataFrame:
    """Add ``name``, of type ``kind``: the sum of ``value`` over earlier rows (smaller ``order``; with
    ``inclusive`` also this row) of the same ``keys``.

    A window over a whole key would put one very active key in one task. Instead
    the ``order`` values (unique, integral) are cut into blocks: values are summed
    per (key, block) with a partial aggregation, prefix-summed over each key's
    blocks (one short row per block), and added to a running sum inside the
    block, which holds at most ``block`` rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cut = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block))).withColumn("__val", value)
    per_block = cut.groupBy(*keys, "__blk").agg(F.sum("__val").alias("__c"))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "__blk", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    counted = cut.withColumn("__in", F.coalesce(F.sum("__val").over(inside), F.lit(0)))
    return (counted.join(offsets, [*keys, "__blk"])
            .withColumn(name, (F.col("__off") + F.col("__in")).cast(kind))
            .drop("__blk", "__val", "__off", "__in"))


def running_count(df: DataFrame, key: str, order: str, flag: Column, name: str,
                  block: int = 1 << 20) -> DataFrame:
    """Add ``name``: how many earlier rows (smaller ``order``) of the same ``key`` satisfy
    ``flag``; block-wise, see ``running_sum``."""
    return running_sum(df, key, order, F.when(flag, 1).otherwise(0), name, False, block)


def running_last(df: DataFrame, keys: list[str] | str, order: str, value: Column, name: str,
                 block: int = 1 << 20, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among earlier rows of the same ``keys`` (by
    ``order``; with ``inclusive`` also this row), computed block-wise like ``running_count``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cut = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block))).withColumn("__val", value)
    per_block = (cut.where(F.col("__val").isNotNull()).groupBy(*keys, "__blk")
                 .agg(F.max_by("__val", F.col(order)).alias("__last")))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    counted = cut.withColumn("__in", F.last("__val", ignorenulls=True).over(inside))
    # Blocks without any value still need the carry from earlier blocks.
    blocks = cut.select(*keys, "__blk").distinct()
    all_blocks = blocks.join(per_block.select(*keys, "__blk", "__last"), [*keys, "__blk"], "left")
    carry_all = all_blocks.select(*keys, "__blk", F.last("__last", ignorenulls=True).over(before).alias("__carry"))
    return (counted.join(carry_all, [*keys, "__blk"], "left")
            .withColumn(name, F.coalesce("__in", "__carry"))
            .drop("__blk", "__val", "__in", "__carry"))
