"""Stock and order maintenance jobs over a folder of shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import inventory, orders, valuation
from folio.sources.files import saved
from folio.sources.tables import Tables

NEW_LINES_FROM = 1672531200     # lines at or after this second are "new" sales
DELETED_BEFORE = 1640995200     # lines before this second are treated as deleted
REFRESH_AS_OF = 1672531200      # the coupon sweep's clock


def stock_after_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock after the lines created since NEW_LINES_FROM were sold (no floor at zero)."""
    t = Tables(spark, tables_dir)
    new = t.order_details.where(F.col("created_at") >= NEW_LINES_FROM)
    return inventory.stock_after_sales(t.products, new)


def stock_after_line_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock after the lines created before DELETED_BEFORE were deleted."""
    t = Tables(spark, tables_dir)
    deleted = t.order_details.where(F.col("created_at") < DELETED_BEFORE)
    return inventory.stock_after_line_deletes(t.products, deleted)


def stock_after_cancels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock after the cancelled orders, as the shop's trigger does and corrected."""
    t = Tables(spark, tables_dir)
    return inventory.stock_after_cancels(t.products, t.order_details,
                                         t.shop_orders.where(F.col("status") == 0))


def stock_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stock against receipts minus non-cancelled sales: the drift per product."""
    t = Tables(spark, tables_dir)
    return inventory.stock_reconciliation(t.products, t.product_cost, t.order_details, t.shop_orders)


def coupon_redemptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon uses left after every stored order redeemed its promo."""
    t = Tables(spark, tables_dir)
    return orders.coupon_redemptions(t.coupons, t.shop_orders)


def order_changes(changed: dict[str, DataFrame], products: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The outputs of ``order_cancel`` or ``order_set_status`` with the ``stock`` that the
    orders they cancelled leave."""
    return changed | {"stock": inventory.stock_after_cancels(products, lines, changed["cancelled"])}


def coupon_refresh_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The scheduled coupon sweep at REFRESH_AS_OF: writes the coupon table and returns the
    enabled flag before and after."""
    swept = orders.coupon_refresh(Tables(spark, tables_dir).coupons, REFRESH_AS_OF)
    out = saved(spark, {"coupons": swept}, "coupon-refresh", target)["coupons"]
    return out.select("id", "is_enable_before", F.col("is_enable").alias("is_enable_after"))


def coupon_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that use a coupon which their customer had used before."""
    t = Tables(spark, tables_dir)
    return orders.coupon_reuse(t.shop_orders, t.coupons)


def order_total_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored subtotal or line discounts disagree with their lines."""
    t = Tables(spark, tables_dir)
    return orders.order_total_audit(t.shop_orders, t.order_details)


_LINES = "(SELECT DISTINCT id, product_id, order_id, quantity, created_at FROM order_details WHERE product_id IS NOT NULL)"

STOCK_AFTER_SALES_SQL = f"""
SELECT p.id AS product_id, CAST(p.quantity AS BIGINT) - coalesce(s.q, 0) AS quantity
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM {_LINES}
  WHERE created_at >= {NEW_LINES_FROM} GROUP BY product_id) s ON s.product_id = p.id
"""

STOCK_AFTER_LINE_DELETES_SQL = f"""
SELECT p.id AS product_id, CAST(p.quantity AS BIGINT) + coalesce(s.q, 0) AS quantity
FROM products p LEFT JOIN (SELECT product_id, SUM(quantity) AS q FROM {_LINES}
  WHERE created_at < {DELETED_BEFORE} GROUP BY product_id) s ON s.product_id = p.id
"""

STOCK_AFTER_CANCELS_SQL = f"""
WITH c AS (SELECT product_id, SUM(quantity) AS q FROM {_LINES}
           WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 0) GROUP BY product_id)
SELECT p.id AS product_id, CAST(p.quantity - coalesce(c.q, 0) AS BIGINT) AS quantity_reference,
       CAST(p.quantity + coalesce(c.q, 0) AS BIGINT) AS quantity_corrected
FROM products p LEFT JOIN c ON c.product_id = p.id
"""

STOCK_RECONCILIATION_SQL = f"""
WITH r AS (SELECT product_id, SUM(quantity) AS q FROM product_cost WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, SUM(quantity) AS q FROM {_LINES} l
      WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE status = 0) GROUP BY 1)
SELECT p.id AS product_id, CAST(coalesce(r.q, 0) AS BIGINT) AS received,
       CAST(coalesce(s.q, 0) AS BIGINT) AS sold,
       CAST(coalesce(r.q, 0) - coalesce(s.q, 0) AS BIGINT) AS expected, p.quantity AS stored,
       CAST(p.quantity - (coalesce(r.q, 0) - coalesce(s.q, 0)) AS BIGINT) AS drift
FROM products p LEFT JOIN r ON r.product_id = p.id LEFT JOIN s ON s.product_id = p.id
"""

_FOLD = "replace(strip_accents(lower({})), 'đ', 'd')"

COUPON_REDEMPTIONS_SQL = f"""
WITH k AS (SELECT {_FOLD.format('code')} AS k, min(id) AS id FROM coupons GROUP BY 1),
u AS (SELECT k.id, COUNT(*) AS n FROM shop_orders o JOIN k ON k.k = {_FOLD.format('o.promo')}
      WHERE o.promo IS NOT NULL AND o.promo <> 'None' GROUP BY k.id)
SELECT c.id, c.code, c.amount AS amount_before, CAST(c.amount - coalesce(u.n, 0) AS BIGINT) AS amount_after
FROM coupons c LEFT JOIN u ON u.id = c.id
"""

COUPON_REFRESH_SQL = f"""
SELECT id, is_enable AS is_enable_before,
  CASE WHEN is_enable AND (end_date < {REFRESH_AS_OF} OR start_date > {REFRESH_AS_OF} OR amount < 1) THEN false
       WHEN NOT is_enable AND start_date < {REFRESH_AS_OF} AND {REFRESH_AS_OF} < end_date AND amount > 0 THEN true
       ELSE is_enable END AS is_enable_after
FROM coupons
"""

ORDER_TOTAL_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, quantity, price, discount FROM order_details WHERE order_id IS NOT NULL),
s AS (SELECT order_id, SUM(quantity * price) AS sub, SUM(quantity * discount) AS disc FROM l GROUP BY 1)
SELECT o.id, CAST(coalesce(s.sub, 0) AS DECIMAL(38,2)) AS lines_subtotal, o.subtotal AS stored_subtotal,
       CAST(coalesce(s.disc, 0) AS DECIMAL(38,2)) AS lines_item_discount,
       o.item_discount AS stored_item_discount,
       coalesce(coalesce(s.sub, 0) = o.subtotal AND coalesce(s.disc, 0) = o.item_discount, false) AS matches
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id
"""

COUPON_REUSE_SQL = f"""
WITH k AS (SELECT {_FOLD.format('code')} AS k, min(id) AS id FROM coupons GROUP BY 1),
u AS (SELECT o.id AS order_id, o.user_id, k.id AS coupon_id, o.discount, ROW_NUMBER() OVER w AS use_number, first(o.id) OVER w AS first_order_id
      FROM shop_orders o JOIN k ON k.k = {_FOLD.format('o.promo')} WHERE o.promo IS NOT NULL AND o.promo <> 'None'
      WINDOW w AS (PARTITION BY o.user_id, k.id ORDER BY o.created_at, o.id))
SELECT order_id, user_id, coupon_id, use_number, first_order_id, discount FROM u WHERE use_number > 1
"""


def stock_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock receipt with what its units earned so far and what is left of them."""
    t = Tables(spark, tables_dir)
    return valuation.stock_valuation(t.product_cost, t.order_details, t.shop_orders)


STOCK_VALUATION_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, order_id, created_at, price - discount AS net, quantity FROM order_details),
s AS (SELECT product_id, net, SUM(quantity) OVER w AS upto, quantity FROM l
      WHERE product_id IS NOT NULL AND quantity >= 1 AND (order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE status = 0))
      WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id)),
r AS (SELECT id, product_id, cost, quantity, SUM(quantity) OVER (PARTITION BY product_id ORDER BY created_at, id) AS upto FROM product_cost
      WHERE product_id IS NOT NULL AND quantity >= 1),
m AS (SELECT r.id, r.product_id, r.cost, r.quantity, s.net,
             CASE WHEN s.upto IS NOT NULL THEN least(r.upto, s.upto) - greatest(r.upto - r.quantity, s.upto - s.quantity) END AS units
      FROM r LEFT JOIN s ON s.product_id = r.product_id AND s.upto - s.quantity < r.upto AND r.upto - r.quantity < s.upto),
g AS (SELECT id, product_id, cost, quantity, CAST(coalesce(SUM(units), 0) AS BIGINT) AS units_sold, coalesce(SUM(units * net), 0) AS revenue FROM m GROUP BY ALL)
SELECT id AS receipt_id, product_id, units_sold, revenue, revenue - units_sold * cost AS profit,
       quantity - units_sold AS units_left, (quantity - units_sold) * cost AS value_left FROM g
"""
