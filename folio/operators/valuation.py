"""Valuing stock first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.lines import sold_lines
from folio.functions.ordering import running_last, running_sum, with_position
from folio.schemas import WIDE_MONEY


def stock_valuation(receipts: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What each stock receipt has earned so far and what its unsold units are worth.

    The n-th sold unit of a product is its n-th received one, in order of time and id, also if
    it was sold before it came in. Lines of cancelled orders (status 0) are no sales; lines of
    unknown orders are. Rows without a product or with less than one unit are left out.

    Units and money are summed up along each product's sales. A receipt's share is then the
    difference of two such sums, where its units begin and where they end, so sales are never
    paired with receipts. All running values are computed block by block: a best-selling
    title is spread over tasks.
    """
    cancelled = orders.where(F.col("status") == 0).select(F.col("id").alias("order_id"))
    sales = sold_lines(lines, "order_id", "created_at", "quantity", "price", "discount").join(cancelled, "order_id", "left_anti")
    nothing = F.lit(None).cast(WIDE_MONEY)
    moves = sales.select("id", "product_id", "created_at", "quantity", F.lit(True).alias("is_sale"), (F.col("price") - F.col("discount")).cast(WIDE_MONEY).alias("net"),
                         nothing.alias("cost")).unionByName(
        receipts.select("id", "product_id", "created_at", "quantity", F.lit(False).alias("is_sale"), nothing.alias("net"), F.col("cost").cast(WIDE_MONEY).alias("cost")))
    moves = moves.where("product_id is not null and quantity >= 1").withColumn("quantity", F.col("quantity").cast("long"))
    moves = with_position(moves, [F.col("created_at"), F.col("id"), F.col("is_sale")], "place")
    moves = running_sum(moves, ["product_id", "is_sale"], "place", F.col("quantity"), "unit")
    sold = running_sum(moves.where("is_sale"), "product_id", "place", F.col("quantity") * F.col("net"), "earned", kind="decimal(38,2)")

    sale = F.struct("unit", "quantity", "net", "earned")
    points = sold.select("product_id", "unit", sale.alias("sale"), F.lit(None).cast("struct<id:string,quantity:bigint,cost:decimal(38,2)>").alias("receipt"), F.lit(0).alias("sign"))
    receipt = F.struct("id", "quantity", "cost")
    for sign, unit in ((-1, F.col("unit")), (1, F.col("unit") + F.col("quantity"))):
        points = points.unionByName(moves.where("not is_sale").select(
            "product_id", unit.alias("unit"), F.lit(None).cast(points.schema["sale"].dataType).alias("sale"), receipt.alias("receipt"), F.lit(sign).alias("sign")))
    # Where a sale starts at the very unit, the one before it gives the same sums.
    at = running_last(points, "product_id", "unit", F.col("sale"), "last").where("sign != 0")
    within = F.least(F.col("unit") - F.col("last.unit"), F.col("last.quantity"))
    shares = at.groupBy("receipt", "product_id").agg(
        F.coalesce(F.sum(F.col("sign") * (F.col("last.unit") + within)), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.col("sign") * (F.col("last.earned") + within * F.col("last.net"))), F.lit(0)).cast(WIDE_MONEY).alias("revenue"))
    left = F.col("receipt.quantity") - F.col("units_sold")
    return shares.select(F.col("receipt.id").alias("receipt_id"), "product_id", "units_sold", "revenue",
                         (F.col("revenue") - F.col("units_sold") * F.col("receipt.cost")).cast(WIDE_MONEY).alias("profit"),
                         left.alias("units_left"), (left * F.col("receipt.cost")).cast(WIDE_MONEY).alias("value_left"))
