"""Mixing the sources of a corpus to target weights with hash thresholds.

Every document has a fixed place between 0 and 2^32 given by a hash of its id. A
source that should give ``target`` words takes each document ``target // size`` times
and once more below a threshold. The threshold comes from a histogram of words by
source and hash bucket; only the bucket in which the budget ends is looked at more
closely. If it ends in a long document, further thresholds for shorter ones fill the
gap. Choosing documents is then a plain filter: nothing is sorted, and the same
corpus always gives the same mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.texts import stored

WORD = r"[^\x20\x09-\x0D]+"
HALF = 16  # bits of a hash place looked at by each histogram


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(key: str) -> Column:
    """A document's fixed place: 32 bits of a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 32)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most: float) -> DataFrame:
    """``key, source_size, target`` per source of ``sizes`` (``key, __size``).

    Sources in code-point order (null last) get ``weights`` in turn and share
    ``total_share`` times all words. No target exceeds ``most`` times its source;
    what that frees goes to the others by weight. As a level: every source gets
    ``min(most * size, level * weight)``.
    """
    per = sizes.groupBy("key").agg(F.sum("__size").cast("long").alias("source_size"))
    # One row per source from here on.
    named = per.withColumn("w", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1))
    capped = named.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("w"))
    order = Window.orderBy("full_at", "key")
    everything = Window.partitionBy()
    level = ((total_share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = capped.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    first = F.max(F.when(F.col("full_at") == F.col("reached"), F.col("level"))).over(everything)
    return (levels.withColumn("reached", reached).withColumn("first", first)
            .select("key", "source_size",
                    F.least("cap", F.coalesce(F.col("first") * F.col("w"), F.col("cap"))).alias("target")))


def budget_end(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the budget of each source ends among ``sizes``: ``key, left, cut, cut_id``.

    ``budgets`` has ``key, left``. Documents below ``(cut, cut_id)`` fit and that one does
    not; ``left`` is what they leave of the budget. If all fit, ``cut`` is 2^32."""
    state = budgets.select("key", "left", F.lit(0).cast("long").alias("cut"))
    # Two nested histograms: of all documents, then of those in the bucket where the budget ends.
    for shift in (HALF, 0):
        known = stored(state, "mix-state")
        inside = sizes.join(known.select("key", "cut"), "key")
        if shift == 0:
            inside = inside.where(F.shiftright("at", HALF) == F.shiftright("cut", HALF))
        histogram = (inside.groupBy("key", F.shiftright("at", shift).alias("bucket")).agg(F.sum("__size").alias("n"))
                     .withColumn("upto", F.sum("n").over(Window.partitionBy("key").orderBy("bucket"))))
        ends = (histogram.join(known.select("key", "left"), "key").where(F.col("upto") > F.col("left"))
                .groupBy("key").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("n")).alias("before"))).alias("end")))
        # No bucket is left over if the rest of the source is taken whole.
        state = known.join(ends, "key", "left").select(
            "key", (F.col("left") - F.coalesce("end.before", F.lit(0))).alias("left"),
            F.coalesce(F.shiftleft("end.bucket", shift), F.lit(1 << 32)).alias("cut"))
    known = stored(state, "mix-state")
    # Documents that share one of 2^32 places: a few at most, cut by id.
    last = (sizes.join(known, "key").where("at = cut").groupBy("key", "left", "doc_id").agg(F.sum("__size").alias("n"))
            .withColumn("upto", F.sum("n").over(Window.partitionBy("key").orderBy("doc_id"))))
    ids = (last.where(F.col("upto") > F.col("left")).groupBy("key")
           .agg(F.min(F.struct(F.col("doc_id").alias("id"), (F.col("upto") - F.col("n")).alias("before"))).alias("end")))
    return known.join(ids, "key", "left").select(
        "key", (F.col("left") - F.coalesce("end.before", F.lit(0))).alias("left"), "cut", F.col("end.id").alias("cut_id"))


def thresholds(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
               most: float = 2.0) -> DataFrame:
    """One row per source: ``key, source_size, target, base`` and what is taken once more:
    documents below ``(cut, cut_id)``, and those that one of ``fills`` takes."""
    sizes = stored(docs.select("doc_id", source_key().alias("key"), word_count(F.col("text")).alias("__size"),
                               place("doc_id").alias("at")), "mix-sizes")
    state = stored(source_targets(sizes, weights, total_share, most).withColumn(
        "base", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")), "mix-targets")
    first = stored(budget_end(sizes, state.select("key", (F.col("target") - F.col("base") * F.col("source_size")).alias("left"))), "mix-cuts")
    # The budget ends in a document that is too long for the rest of it. Shorter ones beyond
    # fill the gap, up to the next that is too long, until none fits.
    fills, last = [], first
    while True:
        gaps = last.where(f"left >= 1 and cut < {1 << 32}").select(
            "key", F.col("left").alias("most"), F.col("cut").alias("since"), F.col("cut_id").alias("since_id"))
        if gaps.isEmpty():
            break
        beyond = (F.col("at") > F.col("since")) | ((F.col("at") == F.col("since")) & (F.col("doc_id") > F.col("since_id")))
        rest = sizes.join(gaps, "key").where(beyond & F.col("__size").between(1, F.col("most"))).select(sizes.columns)
        last = stored(budget_end(rest, gaps.select("key", F.col("most").alias("left"))).join(gaps, "key"), "mix-fills")
        fills.append(last)
    cuts = first.select("key", "cut", "cut_id")
    if not fills:
        fills = [first.where("false").selectExpr("*", "left as most", "cut as since", "cut_id as since_id")]
    parts = reduce(DataFrame.unionByName, fills).groupBy("key").agg(F.collect_list(F.struct("most", "since", "since_id", "cut", "cut_id")).alias("fills"))
    return stored(state.join(cuts, "key").join(parts, "key", "left"), "mix-thresholds")


def source_key() -> Column:
    """Sorts like ``source`` with null last, and is never null itself."""
    return F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))


def before(cut: Column, cut_id: Column) -> Column:
    return (F.col("at") < cut) | ((F.col("at") == cut) & F.coalesce(F.col("doc_id") < cut_id, F.lit(False)))


def taken_again() -> Column:
    """Whether a document of a joined row is taken once more than ``base`` times."""
    fill = F.exists("fills", lambda f: F.col("size").between(1, f.most) & before(f.cut, f.cut_id)
                    & ((F.col("at") > f.since) | ((F.col("at") == f.since) & (F.col("doc_id") > f.since_id))))
    return before(F.col("cut"), F.col("cut_id")) | F.coalesce(fill, F.lit(False))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``mix``: ``size, source_size, target,
    taken, copies``.

    ``copies`` says how often the mix takes the document and ``taken`` how many words
    that gives. Documents without words, also those with a null text, count as size 0
    and are taken by the same thresholds. Repeated rows are taken alike. A source misses its
    target by less than any document that could still be taken.
    A column called ``mix`` is replaced.
    """
    cuts = thresholds(docs, weights, total_share, most)
    columns = [c for c in docs.columns if c != "mix"]
    # Names from docs stay inside a struct, so they cannot clash with those of the thresholds.
    keyed = docs.select(F.struct(*columns).alias("row"), "doc_id", source_key().alias("key"), place("doc_id").alias("at"))
    copies = F.col("base") + taken_again().cast("int")
    joined = keyed.withColumn("size", word_count(F.col("row.text"))).join(cuts, "key").withColumn("copies", copies)
    return joined.select(*[F.col("row")[c].alias(c) for c in columns],
                         F.struct("size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies").alias("mix"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mix``'s result as often as the mix takes it."""
    columns = [c for c in mixed.columns if c != "mix"]
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))).alias("mix")
    return mixed.where("mix.copies > 0").select(*columns, copies).drop("mix")
