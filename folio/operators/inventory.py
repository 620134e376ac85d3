"""Stock and receipts: the effects the shop's database triggers had on stock,
stock intake, product creation and image attachment, as bulk operations.

Stock is a counter: opening value plus a sum of signed movements. Movements are
summed per product with a partial aggregation before they meet the products
table, so a best-selling title never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.lines import sold_lines
from folio.schemas import WIDE_MONEY


def _movement(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("__moved"))


def adjust_stock(products: DataFrame, movement: DataFrame, sign: int) -> DataFrame:
    """product_id and quantity = stock + sign × moved units (products without movement keep theirs)."""
    return (products.select(F.col("id").alias("product_id"), "quantity")
            .join(movement, "product_id", "left")
            .select("product_id", (F.col("quantity").cast("long") +
                                   F.lit(sign) * F.coalesce("__moved", F.lit(0))).alias("quantity")))


def stock_after_sales(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Lower stock by the quantities of newly inserted lines; no floor at zero."""
    return adjust_stock(products, _movement(sold_lines(new_lines, "quantity")), -1)


def stock_after_line_deletes(products: DataFrame, deleted_lines: DataFrame) -> DataFrame:
    """Raise stock by the quantities of deleted lines."""
    return adjust_stock(products, _movement(sold_lines(deleted_lines, "quantity")), +1)


def cancelled_units(lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Units per product on the lines of the given cancelled orders (each order once)."""
    ids = cancelled.select(F.col("id").alias("order_id")).distinct()
    return _movement(sold_lines(lines, "order_id", "quantity").join(ids, "order_id", "left_semi"))


def stock_after_cancels(products: DataFrame, lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Stock after cancels: as the shop's trigger does (subtracting the lines a second
    time, ``quantity_reference``) and corrected (adding them back, ``quantity_corrected``)."""
    moved = cancelled_units(lines, cancelled)
    base = products.select(F.col("id").alias("product_id"), "quantity").join(moved, "product_id", "left")
    c = F.coalesce("__moved", F.lit(0))
    q = F.col("quantity").cast("long")
    return base.select("product_id", (q - c).alias("quantity_reference"),
                       (q + c).alias("quantity_corrected"))


def stock_reconciliation(products: DataFrame, costs: DataFrame, lines: DataFrame,
                         orders: DataFrame) -> DataFrame:
    """Stored stock against receipts minus non-cancelled sales, per product."""
    received = (costs.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.sum("quantity").cast("long").alias("received")))
    cancelled = orders.where(F.col("status") == 0).select(F.col("id").alias("order_id"))
    sold = _movement(sold_lines(lines, "order_id", "quantity")
                     .join(cancelled, "order_id", "left_anti")).withColumnRenamed("__moved", "sold")
    out = (products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stored"))
           .join(received, "product_id", "left").join(sold, "product_id", "left")
           .select("product_id", F.coalesce("received", F.lit(0)).cast("long").alias("received"),
                   F.coalesce("sold", F.lit(0)).cast("long").alias("sold"), "stored"))
    return (out.withColumn("expected", F.col("received") - F.col("sold"))
            .withColumn("drift", F.col("stored").cast("long") - F.col("expected"))
            .select("product_id", "received", "sold", "expected", "stored", "drift"))


INTAKE_NOTE = "Nhap hang luc: "  # the shop's note on a stock receipt, followed by the epoch second


def receipt_rows(requests: DataFrame, as_of: int) -> DataFrame:
    """Receipt rows from intake requests (id, product_id, buy_price, quantity):
    cost = buy_price, total = buy_price × quantity, stamped ``as_of`` with the intake note."""
    return requests.select(
        "id", "product_id", F.col("buy_price").cast("decimal(18,2)").alias("cost"),
        F.col("quantity").cast("int").alias("quantity"),
        (F.col("buy_price") * F.col("quantity")).cast(WIDE_MONEY).alias("total"),
        F.lit(as_of).cast("long").alias("created_at"),
        F.lit(f"{INTAKE_NOTE}{as_of}").alias("content"))


def restock(products: DataFrame, receipts_in: DataFrame, as_of: int) -> dict[str, DataFrame]:
    """Apply intake requests (id, product_id, buy_price, quantity).

    Returns ``products`` (new snapshot, stock raised, price unchanged),
    ``receipts`` (one new receipt per accepted request), ``rejects`` (requests
    for unknown products, with a reason) and ``summary`` (per product: stock
    before and after, price).
    """
    ids = products.select(F.col("id").alias("product_id"))
    accepted = receipts_in.join(ids, "product_id", "left_semi")
    rejects = receipts_in.join(ids, "product_id", "left_anti").withColumn("reason",
                                                                         F.lit("missing_product"))
    moved = accepted.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("__moved"))
    summary = (products.select(F.col("id").alias("product_id"), F.col("quantity").alias("quantity_before"),
                               "price")
               .join(moved, "product_id", "left")
               .select("product_id", "quantity_before",
                       (F.col("quantity_before").cast("long") + F.coalesce("__moved", F.lit(0)))
                       .alias("quantity_after"), "price"))
    new_products = (products.join(moved.withColumnRenamed("product_id", "id"), "id", "left")
                    .withColumn("quantity", (F.col("quantity") + F.coalesce("__moved", F.lit(0)))
                                .cast("int")).drop("__moved"))
    return {"products": new_products, "receipts": receipt_rows(accepted, as_of),
            "rejects": rejects, "summary": summary}


def check_product_parents(requests: DataFrame, categories: DataFrame, publishers: DataFrame,
                          authors: DataFrame) -> DataFrame:
    """Add ``reason``: the first missing parent in the order category, publisher, author."""
    out = requests
    checks = []
    for fk, parents, reason in (("category_id", categories, "missing_category"),
                                ("publisher_id", publishers, "missing_publisher"),
                                ("author_id", authors, "missing_author")):
        flag = f"__has_{fk}"
        out = out.join(parents.select(F.col("id").alias(fk)).distinct()
                       .withColumn(flag, F.lit(True)), fk, "left")
        checks.append((flag, reason))
    reason = F.lit(None).cast("string")
    for flag, why in reversed(checks):
        reason = F.when(F.col(flag).isNull(), F.lit(why)).otherwise(reason)
    return out.withColumn("reason", reason).drop(*[f for f, _ in checks])


def create_products(requests: DataFrame, categories: DataFrame, publishers: DataFrame,
                    authors: DataFrame, as_of: int) -> dict[str, DataFrame]:
    """Create products from requests (product columns plus buy_price) whose category,
    publisher and author exist, each with an opening receipt of its stock.

    Returns ``results`` (id, accepted, reason, receipt_cost, receipt_quantity,
    receipt_total), ``products``, ``receipts`` and ``rejects``.
    """
    checked = check_product_parents(requests, categories, publishers, authors) \
        .withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    results = checked.select(
        "id", "accepted", "reason",
        F.when(ok, F.col("buy_price")).cast("decimal(18,2)").alias("receipt_cost"),
        F.when(ok, F.col("quantity")).cast("int").alias("receipt_quantity"),
        F.when(ok, F.col("buy_price") * F.col("quantity")).cast(WIDE_MONEY).alias("receipt_total"))
    accepted = checked.where(ok)
    receipts = receipt_rows(accepted.select(F.sha2(F.concat_ws(":", F.lit("opening"), "id"), 256)
                                            .alias("id"), F.col("id").alias("product_id"),
                                            "buy_price", "quantity"), as_of)
    products = accepted.drop("buy_price", "reason", "accepted")
    return {"results": results, "products": products, "receipts": receipts,
            "rejects": checked.where(~ok).select("id", "reason")}


def attach_images(images: DataFrame, requests: DataFrame) -> DataFrame:
    """Point listed images at a product; the request with the largest seq wins.

    ``requests`` has seq, product_id and image_ids (array). Unknown image ids
    create nothing; unlisted images keep their product (null included).
    """
    listed = (requests.select("seq", "product_id", F.explode("image_ids").alias("id"))
              .groupBy("id").agg(F.max_by("product_id", "seq").alias("__new"),
                                 F.lit(True).alias("__listed")))
    return (images.join(listed, "id", "left")
            .withColumn("product_id", F.when(F.col("__listed"), F.col("__new"))
                        .otherwise(F.col("product_id")))
            .drop("__new", "__listed"))
