"""Report jobs over a folder of shop tables, with reference SQL for each.

The SQL constants state each report's result over the tables registered as
views under their own names; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import reports
from folio.sources.tables import Tables

# Analyst date range used by the profit reports (inclusive epoch seconds).
PROFIT_FROM, PROFIT_TO = 1614075480, 1614251196


def best_sellers_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Dashboard ranking: the k products with most units sold, with title and price, padded to k."""
    t = Tables(spark, tables_dir)
    return reports.best_sellers(t.order_details, t.products, k)


def best_revenue_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Dashboard ranking by the shop's revenue, (Σ units) × (Σ net unit price), padded to k."""
    t = Tables(spark, tables_dir)
    return reports.best_revenue(t.order_details, t.products, k).select(
        "rank", "product_id", "title", "revenue")


def true_revenue_ranking_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Corrected revenue ranking: Σ units × net unit price, top k, no padding."""
    t = Tables(spark, tables_dir)
    return reports.true_revenue_ranking(t.order_details, t.products, k)


def profit_report_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The analyst profit report over PROFIT_FROM..PROFIT_TO, as the shop computes it."""
    t = Tables(spark, tables_dir)
    return reports.profit_report(t.order_details, t.product_cost, t.products, PROFIT_FROM,
                                 PROFIT_TO, k)


def true_profit_ranking_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Corrected profit over PROFIT_FROM..PROFIT_TO: revenue − units × weighted mean cost."""
    t = Tables(spark, tables_dir)
    return reports.true_profit_ranking(t.order_details, t.product_cost, t.products, PROFIT_FROM,
                                       PROFIT_TO, k)


def intake_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-intake report over all receipts: mean cost, units and spend per product."""
    t = Tables(spark, tables_dir)
    return reports.intake_statistics(t.product_cost, t.products, 0, 9999999999)


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, units and net revenue per UTC day."""
    return reports.daily_sales(Tables(spark, tables_dir).order_details)


def approx_best_sellers_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Best sellers computed from raw sums plus an exact recount of the candidates."""
    t = Tables(spark, tables_dir)
    return reports.approx_best_sellers(t.order_details, t.products, k)


def pad_top_k_job(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Best sellers over the analyst range, padded to k with unsold products."""
    from pyspark.sql import functions as F
    t = Tables(spark, tables_dir)
    lines = t.order_details.where(F.col("created_at").between(PROFIT_FROM, PROFIT_TO))
    top = reports.ranked(reports.units_per_product(lines),
                         [F.desc("units"), F.asc("product_id")], k)
    return reports.pad_top_k(top, t.products, k, "units", seed).select("rank", "product_id", "units")


def random_products_job(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """n distinct products drawn repeatably for a seed."""
    return reports.random_products(Tables(spark, tables_dir).products, n, seed).select(
        "id", "title", "price")


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's sale prices over time, each period with one price and discount."""
    return reports.price_history(Tables(spark, tables_dir).order_details)


# Distinct lines that name a product, shared by the ranking SQL below.
_LINES_SQL = """
    SELECT DISTINCT id, product_id, quantity, price, discount, created_at
    FROM order_details WHERE product_id IS NOT NULL
"""

# Top 10 products by units sold, ties to the smaller id (no padding needed when
# at least 10 products sold).
BEST_SELLERS_SQL = f"""
WITH l AS ({_LINES_SQL}),
u AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM l GROUP BY product_id),
r AS (SELECT product_id, units, ROW_NUMBER() OVER (ORDER BY units DESC, product_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.title, p.price, units
FROM r LEFT JOIN products p ON p.id = r.product_id WHERE rank <= 10
"""

# Top 10 by (Σ quantity) × (Σ (price − discount)).
BEST_REVENUE_SQL = f"""
WITH l AS ({_LINES_SQL}),
u AS (SELECT product_id, CAST(SUM(quantity) * SUM(price - discount) AS DECIMAL(38,2)) AS revenue
      FROM l GROUP BY product_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.title, revenue
FROM r LEFT JOIN products p ON p.id = r.product_id WHERE rank <= 10
"""

# Top 10 by Σ quantity × (price − discount).
TRUE_REVENUE_RANKING_SQL = f"""
WITH l AS ({_LINES_SQL}),
u AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(quantity * (price - discount)) AS DECIMAL(38,2)) AS revenue
      FROM l GROUP BY product_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.title, units, revenue
FROM r LEFT JOIN products p ON p.id = r.product_id WHERE rank <= 10
"""

# The analyst profit report, written as the shop wrote it: a many-to-many join
# of lines in the range with every receipt of the product.
PROFIT_REPORT_SQL = f"""
WITH l AS (SELECT * FROM ({_LINES_SQL}) WHERE created_at BETWEEN {PROFIT_FROM} AND {PROFIT_TO}),
j AS (SELECT l.*, c.cost FROM l JOIN product_cost c ON c.product_id = l.product_id
      JOIN products p ON p.id = l.product_id),
a AS (SELECT product_id, CAST(SUM(price) AS DECIMAL(38,2)) AS sum_price,
             CAST(SUM(discount) AS DECIMAL(38,2)) AS sum_discount,
             CAST(SUM(price - discount) AS DECIMAL(38,2)) AS net,
             AVG(CAST(cost AS DOUBLE)) AS avg_cost, CAST(SUM(quantity) AS BIGINT) AS units
      FROM j GROUP BY product_id),
b AS (SELECT *, CAST(net AS DOUBLE) - avg_cost AS profit,
             CAST(net * units AS DECIMAL(38,2)) AS total_revenue,
             (CAST(net AS DOUBLE) - avg_cost) * units AS total_profit FROM a),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.title, sum_price, sum_discount, net, avg_cost,
       profit, units, total_revenue, total_profit
FROM r JOIN products p ON p.id = r.product_id WHERE rank <= 10
"""

# Corrected profit: revenue − units × quantity-weighted mean receipt cost.
TRUE_PROFIT_RANKING_SQL = f"""
WITH l AS (SELECT * FROM ({_LINES_SQL}) WHERE created_at BETWEEN {PROFIT_FROM} AND {PROFIT_TO}),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(quantity * (price - discount)) AS DECIMAL(38,2)) AS revenue
      FROM l GROUP BY product_id),
c AS (SELECT product_id, CAST(SUM(cost * quantity) AS DOUBLE) / CAST(SUM(quantity) AS DOUBLE) AS unit_cost
      FROM product_cost WHERE product_id IS NOT NULL GROUP BY product_id HAVING SUM(quantity) <> 0),
b AS (SELECT s.*, unit_cost, CAST(revenue AS DOUBLE) - units * unit_cost AS profit
      FROM s JOIN c USING (product_id)),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY profit DESC, product_id) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.title, units, revenue, unit_cost, profit
FROM r LEFT JOIN products p ON p.id = r.product_id WHERE rank <= 10
"""

# Receipts per product over all dates, numbered by spend.
INTAKE_STATISTICS_SQL = """
WITH a AS (SELECT product_id, CAST(ROUND(AVG(cost), 2) AS DECIMAL(18,2)) AS avg_cost,
                  CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total) AS DECIMAL(38,2)) AS spend
           FROM product_cost WHERE product_id IS NOT NULL AND created_at BETWEEN 0 AND 9999999999
           GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, a.product_id) AS INTEGER) AS position,
       a.product_id, p.title, p.price, avg_cost, units, spend
FROM a JOIN products p ON p.id = a.product_id
"""

# Sales per UTC day.
DAILY_SALES_SQL = """
WITH l AS (SELECT DISTINCT id, created_at, order_id, quantity, price, discount FROM order_details)
SELECT CAST(to_timestamp(created_at) AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * (price - discount)) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY 1
"""


def profit_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and loss per calendar month over all order lines."""
    t = Tables(spark, tables_dir)
    return reports.profit_by_month(t.order_details, t.product_cost)


PROFIT_BY_MONTH_SQL = """
WITH c AS (SELECT product_id, CAST(SUM(cost * quantity) AS DOUBLE) / nullif(SUM(quantity), 0) AS u
           FROM product_cost WHERE product_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT id, created_at, product_id, quantity, quantity * (price - discount) AS r FROM order_details)
SELECT CAST(date_trunc('month', make_timestamp(created_at * 1000000)) AS DATE) AS month,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(r) AS revenue,
       coalesce(SUM(r) FILTER (c.u IS NULL), 0) AS uncosted_revenue, coalesce(SUM(quantity * c.u), 0) AS cost,
       CAST(coalesce(SUM(r) FILTER (c.u IS NOT NULL), 0) AS DOUBLE) - coalesce(SUM(quantity * c.u), 0) AS profit
FROM l LEFT JOIN c ON c.product_id = l.product_id GROUP BY 1
"""


def stock_flow_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods in and goods out per product and calendar month, with opening and closing stock."""
    t = Tables(spark, tables_dir)
    return reports.stock_flow_by_month(t.product_cost, t.order_details, t.shop_orders)


STOCK_FLOW_BY_MONTH_SQL = """
WITH m AS (
  SELECT product_id, created_at, quantity AS received, total AS spent, 0 AS sold FROM product_cost
  UNION ALL
  SELECT product_id, created_at, 0, 0, quantity FROM (SELECT DISTINCT * FROM order_details)
  WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders WHERE status = 0)),
g AS (SELECT product_id, CAST(date_trunc('month', make_timestamp(created_at * 1000000)) AS DATE) AS month,
             SUM(received) AS received, SUM(spent) AS spent, SUM(sold) AS sold
      FROM m WHERE product_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, SUM(received - sold) OVER (PARTITION BY product_id ORDER BY month) AS closing FROM g)
SELECT product_id, month, CAST(closing - received + sold AS BIGINT) AS opening, CAST(received AS BIGINT) AS received,
       spent, CAST(sold AS BIGINT) AS sold, CAST(closing AS BIGINT) AS closing FROM b
"""

PRICE_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, created_at, price, discount, quantity FROM order_details WHERE product_id IS NOT NULL),
c AS (SELECT *, coalesce((price, discount) = lag((price, discount)) OVER w, false) AS same FROM l WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id)),
r AS (SELECT *, SUM(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY product_id ORDER BY created_at, id) AS period FROM c),
p AS (SELECT product_id, CAST(period AS BIGINT) AS period, any_value(price) AS price, any_value(discount) AS discount,
             min(created_at) AS valid_from, CAST(SUM(quantity) AS BIGINT) AS units FROM r GROUP BY ALL)
SELECT product_id, period, price, discount, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, units FROM p
"""
