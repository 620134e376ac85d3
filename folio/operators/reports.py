"""Sales, revenue, profit and stock-intake reports.

Rankings aggregate per product (partial aggregation before the shuffle, so a
best-selling title does not skew a task), cut the top k, and only then look up
product details: the k-row ranking is broadcast into a semi-join on products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.lines import distinct_lines, net_amount, sold_lines
from folio.functions.ordering import ranked, running_last, running_sum, stable_hash_order, with_position
from folio.schemas import WIDE_MONEY
from folio.session import materialize
from folio.sources.files import utc_day


def product_details(top: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Left-join product columns onto a ranking of at most k rows.

    The ranking is bounded by k, so it is broadcast to cut products down to the
    matching rows before the (then tiny) left join.
    """
    wanted = products.select(F.col("id").alias("product_id"), *columns)
    matched = wanted.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    return top.join(F.broadcast(matched), "product_id", "left")


def random_products(products: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """n distinct products drawn repeatably for a seed (a hashed order, cut to n)."""
    return products.orderBy(stable_hash_order(seed, "id"), F.col("id")).limit(n)


def pad_top_k(top: DataFrame, products: DataFrame, k: int = 10, score: str = "units",
              seed: int = 0) -> DataFrame:
    """Fill a ranking shorter than k with other products scored 0, without repeats.

    ``top`` has product_id, ``score`` and ``rank`` (1..r, r ≤ k). Ranked rows keep
    their ranks; padding takes ranks r+1..k. Both inputs to the final numbering
    are bounded by k rows.
    """
    dtype = dict(top.dtypes)[score]
    taken = top.select("product_id")
    spare = (products.select(F.col("id").alias("product_id"))
             .join(F.broadcast(taken), "product_id", "left_anti"))
    pads = (spare.orderBy(stable_hash_order(seed, "product_id"), F.col("product_id")).limit(k)
            .withColumn("__h", stable_hash_order(seed, "product_id")))
    both = (top.select("product_id", F.col(score), F.col("rank").cast("long").alias("__r"),
                       F.lit(None).cast("long").alias("__h"))
            .unionByName(pads.select("product_id", F.lit(0).cast(dtype).alias(score),
                                     F.lit(None).cast("long").alias("__r"), "__h")))
    w = Window.orderBy(F.col("__r").asc_nulls_last(), F.col("__h"), F.col("product_id"))
    return (both.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).drop("__r", "__h"))


def units_per_product(lines: DataFrame) -> DataFrame:
    return sold_lines(lines, "quantity").groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"))


def ranking_with_details(per: DataFrame, products: DataFrame, score: str, k: int, pad: bool,
                         seed: int, *columns: str) -> DataFrame:
    """Top k of a per-product score, with product columns, in one plan.

    The per-product scores are joined once to the product dimension (a full
    outer join when padding, so unsold products are candidates with score 0,
    and sold ids missing from products keep null details). A single bounded
    top-k then orders ranked rows first (score descending, ties to the smaller
    id) and padding after them in a seeded hash order.
    """
    dims = products.select(F.col("id").alias("product_id"), *columns)
    if pad:
        joined = per.withColumn("__sold", F.lit(True)).join(dims, "product_id", "full_outer")
        sold = F.coalesce(F.col("__sold"), F.lit(False))
        dtype = dict(per.dtypes)[score]
        joined = joined.withColumn(score, F.coalesce(F.col(score), F.lit(0).cast(dtype)))
        order = [sold.desc(), F.col(score).desc(),
                 F.when(sold, F.col("product_id")).asc_nulls_last(),
                 stable_hash_order(seed, "product_id").asc(), F.col("product_id").asc()]
        return ranked(joined, order, k).drop("__sold")
    top = ranked(per, [F.desc(score), F.asc("product_id")], k)
    return product_details(top, products, *columns)


def best_sellers(lines: DataFrame, products: DataFrame, k: int = 10, pad: bool = True,
                 seed: int = 0) -> DataFrame:
    """Top k products by units sold (ties to the smaller id), with title and price.

    Lines of every order status count; repeated line deliveries count once. A
    ranking shorter than k is padded with other products at 0 units.
    """
    return ranking_with_details(units_per_product(lines), products, "units", k, pad, seed,
                                "title", "price").select("rank", "product_id", "title", "price", "units")


def best_revenue(lines: DataFrame, products: DataFrame, k: int = 10, mode: str = "reference",
                 pad: bool = True, seed: int = 0) -> DataFrame:
    """Top k products by revenue.

    ``mode="reference"`` keeps the shop's definition, (Σ quantity) × (Σ (price −
    discount)), a product of two sums that overstates products with many lines.
    ``mode="corrected"`` uses Σ quantity × (price − discount).
    """
    sold = sold_lines(lines, "quantity", "price", "discount")
    if mode == "reference":
        per = sold.groupBy("product_id").agg(
            (F.sum("quantity").cast("decimal(20,0)") *
             F.sum(F.col("price") - F.col("discount"))).cast(WIDE_MONEY).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"))
    else:
        per = sold.groupBy("product_id").agg(
            F.sum(net_amount()).cast(WIDE_MONEY).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"))
    if pad:
        per = per.drop("units")
    return ranking_with_details(per, products, "revenue", k, pad, seed, "title")


def true_revenue_ranking(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Corrected revenue ranking (Σ quantity × net unit price); no padding."""
    return best_revenue(lines, products, k, mode="corrected", pad=False).select(
        "rank", "product_id", "title", "units", "revenue")


def _in_range(col: str, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return cond


def profit_report(lines: DataFrame, costs: DataFrame, products: DataFrame, from_date: int,
                  to_date: int, k: int = 10) -> DataFrame:
    """The shop's analyst profit report, with its many-to-many join reproduced exactly.

    The shop joins each line in the range to every receipt of its product, so
    with m receipts every line sum is m times its plain value. Instead of
    building the m-fold join, both sides are aggregated per product and the
    line sums are scaled by m; the receipt mean cost is unchanged by the join.
    Products without receipts, or absent from products, drop out.
    """
    line_sums = (sold_lines(lines.where(_in_range("created_at", from_date, to_date)),
                            "quantity", "price", "discount")
                 .groupBy("product_id")
                 .agg(F.sum("price").alias("s_price"), F.sum("discount").alias("s_discount"),
                      F.sum(F.col("price") - F.col("discount")).alias("s_net"),
                      F.sum("quantity").cast("long").alias("s_units")))
    receipts = (costs.where(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("m"), F.avg(F.col("cost").cast("double")).alias("avg_cost")))
    names = products.select(F.col("id").alias("product_id"), "title")
    m = F.col("m").cast("decimal(20,0)")
    per = (line_sums.join(receipts, "product_id").join(names, "product_id")
           .select("product_id", "title",
                   (m * F.col("s_price")).cast(WIDE_MONEY).alias("sum_price"),
                   (m * F.col("s_discount")).cast(WIDE_MONEY).alias("sum_discount"),
                   (m * F.col("s_net")).cast(WIDE_MONEY).alias("net"),
                   "avg_cost",
                   (F.col("m") * F.col("s_units")).cast("long").alias("units")))
    per = (per.withColumn("profit", F.col("net").cast("double") - F.col("avg_cost"))
           .withColumn("total_revenue",
                       (F.col("net") * F.col("units").cast("decimal(20,0)")).cast(WIDE_MONEY))
           .withColumn("total_profit", F.col("profit") * F.col("units").cast("double")))
    return ranked(per, [F.desc("total_revenue"), F.asc("product_id")], k).select(
        "rank", "product_id", "title", "sum_price", "sum_discount", "net", "avg_cost", "profit",
        "units", "total_revenue", "total_profit")


def true_profit_ranking(lines: DataFrame, costs: DataFrame, products: DataFrame, from_date: int,
                        to_date: int, k: int = 10) -> DataFrame:
    """Corrected profit: revenue − units × quantity-weighted mean buy cost, top k by profit."""
    sales = (sold_lines(lines.where(_in_range("created_at", from_date, to_date)),
                        "quantity", "price", "discount")
             .groupBy("product_id")
             .agg(F.sum("quantity").cast("long").alias("units"),
                  F.sum(net_amount()).cast(WIDE_MONEY).alias("revenue")))
    unit_cost = (costs.where(F.col("product_id").isNotNull())
                 .groupBy("product_id")
                 .agg(F.sum(F.col("cost") * F.col("quantity")).alias("__spend"),
                      F.sum("quantity").alias("__received"))
                 .where(F.col("__received") != 0)
                 .select("product_id",
                         (F.col("__spend").cast("double") / F.col("__received").cast("double"))
                         .alias("unit_cost")))
    per = (sales.join(unit_cost, "product_id")
           .withColumn("profit", F.col("revenue").cast("double") -
                       F.col("units").cast("double") * F.col("unit_cost")))
    top = ranked(per, [F.desc("profit"), F.asc("product_id")], k)
    return product_details(top, products, "title").select(
        "rank", "product_id", "title", "units", "revenue", "unit_cost", "profit")


def intake_statistics(costs: DataFrame, products: DataFrame, from_date: int = 0,
                      to_date: int = 9999999999) -> DataFrame:
    """Per product, over receipts in an inclusive range: mean cost (2 places, half up),
    units received and stored spend; numbered by spend descending, no limit."""
    per = (costs.where(F.col("product_id").isNotNull() & _in_range("created_at", from_date, to_date))
           .groupBy("product_id")
           .agg(F.round(F.avg("cost"), 2).cast("decimal(18,2)").alias("avg_cost"),
                F.sum("quantity").cast("long").alias("units"),
                F.sum("total").cast(WIDE_MONEY).alias("spend")))
    names = products.select(F.col("id").alias("product_id"), "title", "price")
    joined = per.join(names, "product_id")
    return with_position(joined, [F.desc("spend"), F.asc("product_id")]).select(
        F.col("position").cast("int"), "product_id", "title", "price", "avg_cost", "units", "spend")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per UTC calendar day: distinct orders, lines, units and net revenue."""
    distinct = lines.select("id", "created_at", "order_id", "quantity", "price", "discount").distinct()
    return (distinct.withColumn("day", utc_day(F.col("created_at")))
            .groupBy("day")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum(net_amount()).cast(WIDE_MONEY).alias("revenue")))


def approx_best_sellers(lines: DataFrame, products: DataFrame, k: int = 10,
                        candidates_factor: int = 4) -> DataFrame:
    """Best sellers for very large line tables, without de-duplicating every line.

    Pass 1 sums units per product over raw rows: a partial aggregation that
    needs no shuffle keyed by line id, so it costs one exchange of one row per
    product per map task. Repeated deliveries can only raise these sums. Pass 2
    recounts exactly, with repeats once, only the lines of the
    ``candidates_factor × k`` products with the largest raw sums (a broadcast
    semi-join on a bounded id list), and ranks them.

    Every product outside the candidates has exact units at most the raw sum at
    the cut. One scalar check compares that with the k-th exact count among the
    candidates; only if the cut could hide a product is the exact full ranking
    computed instead. Reported units are always exact.
    """
    named = lines.where(F.col("product_id").isNotNull())
    raw = named.groupBy("product_id").agg(F.sum("quantity").alias("raw_units"))
    cut = raw.orderBy(F.desc("raw_units"), F.asc("product_id")).limit(candidates_factor * k)
    candidates = cut.select("product_id")
    exact = (named.join(F.broadcast(candidates), "product_id", "left_semi")
             .select("id", "product_id", "quantity").distinct()
             .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units")))
    top = ranked(exact, [F.desc("units"), F.asc("product_id")], k)
    cut_stats = cut.agg(F.count(F.lit(1)).alias("n"), F.min("raw_units").alias("raw_cut")).first()
    top_stats = top.agg(F.count(F.lit(1)).alias("m"), F.min("units").alias("kth")).first()
    safe = (cut_stats.n < candidates_factor * k) or \
        (top_stats.m == k and top_stats.kth > cut_stats.raw_cut)
    if not safe:
        top = ranked(units_per_product(lines), [F.desc("units"), F.asc("product_id")], k)
    return product_details(top, products, "title").select("rank", "product_id", "title", "units")


def month_of(epoch_seconds: str) -> Column:
    """The first day of the UTC month of an epoch-seconds column."""
    return F.trunc(utc_day(F.col(epoch_seconds)), "month").alias("month")


def profit_by_month(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Units, revenue, cost of goods and profit per calendar month, from all order lines.

    A product's unit cost is the mean buy cost over all its receipts, weighted by units.
    Revenue of lines without one is shown as ``uncosted_revenue`` and left out of profit.
    Lines are summed per month and product before they meet the costs.
    """
    sold = (distinct_lines(lines, "created_at", "product_id", "quantity", "price", "discount")
            .groupBy(month_of("created_at"), "product_id")
            .agg(F.sum("quantity").alias("units"), F.sum(net_amount()).alias("revenue")))
    bought = F.sum("quantity")
    unit = (costs.groupBy("product_id")
            .agg(F.when(bought != 0, F.sum(F.col("cost") * F.col("quantity")).cast("double") / bought).alias("unit_cost")))
    known = F.col("unit_cost").isNotNull()
    months = sold.join(unit, "product_id", "left").groupBy("month").agg(
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast(WIDE_MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(~known, F.col("revenue"))), F.lit(0)).cast(WIDE_MONEY).alias("uncosted_revenue"),
        F.coalesce(F.sum(F.col("units") * F.col("unit_cost")), F.lit(0.0)).alias("cost"))
    return months.withColumn("profit", (F.col("revenue") - F.col("uncosted_revenue")).cast("double") - F.col("cost"))


def stock_flow_by_month(costs: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Opening stock, units received and sold, and closing stock per product and calendar
    month with any movement. Lines of cancelled orders do not count as sold.

    The running balance goes over one row per month, so no product's lines are gathered.
    """
    cancelled = orders.where(F.col("status") == 0).select(F.col("id").alias("order_id"))
    key = ["product_id", "month"]
    received = (costs.where(F.col("product_id").isNotNull()).groupBy("product_id", month_of("created_at"))
                .agg(F.sum("quantity").alias("received"), F.sum("total").alias("spent")))
    sold = (sold_lines(lines, "created_at", "order_id", "quantity").join(cancelled, "order_id", "left_anti")
            .groupBy("product_id", month_of("created_at")).agg(F.sum("quantity").alias("sold")))
    flow = received.join(sold, key, "full_outer").select(
        *key, F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        F.coalesce("spent", F.lit(0)).cast(WIDE_MONEY).alias("spent"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    change = F.col("received") - F.col("sold")
    closing = F.sum(change).over(Window.partitionBy("product_id").orderBy("month")).cast("long")
    return (flow.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
            .select(*key, "opening", "received", "spent", "sold", "closing"))


def price_history(lines: DataFrame) -> DataFrame:
    """The price periods of every product, from the prices that its order lines recorded.

    A period is a run of lines, in order of time and id, with the same price and discount; it
    ends where the next one starts. Lines are numbered once over the whole table and compared
    with the one before them block by block, so a best-selling title is spread over tasks.
    """
    sold = with_position(sold_lines(lines, "created_at", "price", "discount", "quantity"), [F.col("created_at"), F.col("id")], "place")
    terms = F.struct("price", "discount")
    sold = running_last(sold, "product_id", "place", terms, "before", inclusive=False)
    starts = (~F.col("before").eqNullSafe(terms)).cast("int")
    periods = running_sum(sold, "product_id", "place", starts, "period", inclusive=True).groupBy("product_id", "period").agg(
        F.first("price").alias("price"), F.first("discount").alias("discount"), F.min("created_at").alias("valid_from"),
        F.sum(F.col("quantity").cast("long")).alias("units"))
    periods = materialize(periods)
    following = periods.select("product_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["product_id", "period"], "left").select(
        "product_id", "period", "price", "discount", "valid_from", "valid_to", "units")
