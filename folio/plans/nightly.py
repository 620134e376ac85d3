"""The nightly order run: all checkouts of the request log become one new version of the shop's
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import carts, orders
from folio.plans.carts import AS_OF, checkout_tables
from folio.schemas import WIDE_MONEY
from folio.session import scratch_path
from folio.sources.tables import Tables
from folio.sources.versions import Version, VersionStore, common_schema


def log_state(events: DataFrame) -> str:
    """Names the requests in a log, whatever their order and however often each was delivered."""
    codes = events.select(F.xxhash64("seq", "ts", "user_id", "action", "body").cast("decimal(38,0)").alias("code")).distinct()
    count, total = codes.agg(F.count("code"), F.sum("code")).first()
    return f"{count}:{total or 0}"


def stock_report(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product's stock before and after new order lines, with their orders, units and revenue."""
    sold = lines.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("orders"), F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.sum(F.col("quantity") * (F.col("price") - F.col("discount"))).cast(WIDE_MONEY).alias("revenue"))
    none = F.lit(0)
    return products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock_before")).join(sold, "product_id", "left").select(
        "product_id", "stock_before", F.coalesce("orders", none).alias("orders"), F.coalesce("units_sold", none).alias("units_sold"),
        F.coalesce("revenue", none.cast(WIDE_MONEY)).alias("revenue"),
        (F.col("stock_before").cast("long") - F.coalesce("units_sold", none)).alias("stock_after"))


def order_run(tables: Tables, store: VersionStore, as_of: int = AS_OF) -> Version:
    """Commit every checkout in the request log as a new version of ``store``.

    A version holds ``shop_orders`` and ``order_details`` (stored rows and new ones), ``carts``
    and ``cart_lines`` as the log leaves them, ``products`` and ``coupons`` with lowered stock
    and uses, ``rejects`` with the reasons of refused checkouts, and ``stock_report``.

    Order ids follow from the request's number. If the current version was made from the same
    requests, nothing is added and it is returned. After the log has grown, the carts are
    replayed from its start, since late requests can change them; the orders stored before
    the first run are taken over without being copied.
    """
    run = log_state(tables.shop_events)
    before = store.current()
    if before is not None and before.run == run:
        return before
    wide = lambda df: df.select(*[F.col(f.name).cast(WIDE_MONEY if f.dataType.typeName() == "decimal" else f.dataType).alias(f.name) for f in df.schema])
    stored = {"shop_orders": wide(tables.shop_orders), "order_details": wide(tables.order_details)}
    if before is None:
        kept = store.write(stored)
    else:  # the first part of each is what was there before all runs
        kept = Version(0, "", {name: before.parts[name][:1] for name in stored}, {name: before.schemas[name] for name in stored})
    changed = checkout_tables(tables, as_of)
    new = store.write({
        "shop_orders": common_schema(changed["orders"], stored["shop_orders"]),
        "order_details": common_schema(changed["order_lines"], stored["order_details"]),
        "carts": carts.repriced(changed["carts"], changed["cart_lines"], tables.coupons), "cart_lines": changed["cart_lines"], "rejects": changed["rejects"]})
    # What follows from the new orders is computed from their written rows.
    report = store.write({"stock_report": stock_report(tables.products, store.read(new, "order_details"))})
    stock = store.read(report, "stock_report").select(F.col("product_id").alias("id"), F.col("stock_after").alias("quantity"))
    uses = orders.coupon_redemptions(tables.coupons, store.read(new, "shop_orders")).select("id", F.col("amount_after").alias("amount"))
    lowered = store.write({"products": tables.products.drop("quantity").join(stock, "id"), "coupons": tables.coupons.drop("amount").join(uses, "id")})
    return store.publish(run, kept, new, report, lowered)


def nightly_order_run_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Commit all checkouts as a new version of the tables under ``target`` (by default a new folder
    below the shared checkpoint folder) and report each product's stock movement."""
    store = VersionStore(spark, target or scratch_path(spark, "order-run"))
    return store.read(order_run(Tables(spark, tables_dir), store), "stock_report")
