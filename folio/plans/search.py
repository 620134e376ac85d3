"""Search, paging and lookup jobs over a folder of shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ordering import paginate
from folio.operators import search
from folio.sources.tables import Tables

# Accent- and case-insensitive key in DuckDB SQL: lower-case, strip accents, đ as d.
FOLD_SQL = "replace(strip_accents(lower({})), 'đ', 'd')"


def title_search_job(spark: SparkSession, tables_dir: str, q: str = "tuoi tre") -> DataFrame:
    """Products whose title contains the text, ignoring case and accents."""
    return search.title_search(Tables(spark, tables_dir).products, q).select("id", "title")


TITLE_SEARCH_SQL = f"""
SELECT id, title FROM products WHERE {FOLD_SQL.format('title')} LIKE '%tuoi tre%'
"""


def optional_range_filter_job(spark: SparkSession, tables_dir: str, lo=100000, hi=150000) -> DataFrame:
    """Products in a price range; a zero lower bound turns the filter off."""
    return search.optional_range_filter(Tables(spark, tables_dir).products, "price", lo, hi) \
        .select("id", "price")


OPTIONAL_RANGE_FILTER_SQL = """
SELECT id, price FROM products WHERE price BETWEEN 100000 AND 150000
"""


def product_sort_job(spark: SparkSession, tables_dir: str, sort: str = "newest") -> DataFrame:
    """The whole catalogue in the chosen sort order, with positions."""
    return search.product_sort(Tables(spark, tables_dir).products.select("id", "created_at"), sort) \
        .select("position", "id", "created_at")


PRODUCT_SORT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, id) AS position, id, created_at FROM products
"""


def paginate_job(spark: SparkSession, tables_dir: str, limit: int = 20, page: int = 3) -> DataFrame:
    """One page of the catalogue ordered by id, with positions."""
    products = Tables(spark, tables_dir).products.select("id")
    return paginate(products, [F.col("id").asc()], limit, page, position_type="long") \
        .select("position", "id")


PAGINATE_SQL = """
SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY id) AS position, id FROM products)
WHERE position BETWEEN 41 AND 60
"""


def page_metadata_job(spark: SparkSession, tables_dir: str, limit: int = 20, page: int = 1) -> DataFrame:
    """Paging facts (total, pages, previous/next) for products priced from 100000."""
    result = Tables(spark, tables_dir).products.where(F.col("price") >= 100000)
    return search.page_metadata(result, limit, page)


PAGE_METADATA_SQL = """
SELECT CAST(1 AS INTEGER) AS page, CAST(20 AS INTEGER) AS "limit", COUNT(*) AS total,
       CAST(ceil(COUNT(*) / 20.0) AS BIGINT) AS pages, false AS has_prev,
       1 < ceil(COUNT(*) / 20.0) AS has_next
FROM products WHERE price >= 100000
"""


def product_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of the catalogue search with image URLs and the match count."""
    t = Tables(spark, tables_dir)
    return search.product_search(t.products, t.product_images, q="tuoi", sort="price,desc",
                                 min_price=50000, max_price=200000, from_date=0,
                                 to_date=9999999999, limit=20, page=2)


def product_search_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue search with bounds that each work alone: a highest price and a latest
    update time, without lowest ones."""
    t = Tables(spark, tables_dir)
    return search.product_search(t.products, t.product_images, q="tuoi", sort="price,desc", min_price=None,
                                 max_price=200000, from_date=None, to_date=1672531200, limit=20, page=1,
                                 mode="corrected")


PRODUCT_SEARCH_SQL = f"""
WITH m AS (SELECT * FROM products WHERE {FOLD_SQL.format('title')} LIKE '%tuoi%'
           AND price BETWEEN 50000 AND 200000),
o AS (SELECT ROW_NUMBER() OVER (ORDER BY price DESC, id) AS position, * FROM m),
p AS (SELECT * FROM o WHERE position BETWEEN 21 AND 40),
i AS (SELECT product_id, list(image_url ORDER BY id) AS images FROM product_images
      WHERE product_id IN (SELECT id FROM p) GROUP BY product_id)
SELECT CAST(position AS INTEGER) AS position, p.id, title, price, created_at, category_id,
       coalesce(i.images, []) AS images, (SELECT COUNT(*) FROM m) AS total
FROM p LEFT JOIN i ON i.product_id = p.id
"""

PRODUCT_SEARCH_CORRECTED_SQL = (PRODUCT_SEARCH_SQL
                                .replace("price BETWEEN 50000 AND 200000", "price <= 200000 AND updated_at <= 1672531200")
                                .replace("BETWEEN 21 AND 40", "BETWEEN 1 AND 20"))


def order_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin order list: orders of January 2022, page 2, with the match count."""
    orders = Tables(spark, tables_dir).shop_orders
    return search.order_search(orders, 1640995200, 1643673599, 20, 2).select(
        "position", "id", "created_at", "status", "grand_total", "user_id", "total")


ORDER_SEARCH_SQL = """
WITH m AS (SELECT * FROM shop_orders WHERE created_at BETWEEN 1640995200 AND 1643673599),
o AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, * FROM m)
SELECT position, id, created_at, status, grand_total, user_id, (SELECT COUNT(*) FROM m) AS total
FROM o WHERE position BETWEEN 21 AND 40
"""


def coupon_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin coupon list by creation time, page 1, with the match count."""
    coupons = Tables(spark, tables_dir).coupons
    return search.coupon_search(coupons, 1609459200, 1704067200, 20, 1).select(
        "position", "id", "code", "created_at", "is_enable", "total")


COUPON_SEARCH_SQL = """
WITH m AS (SELECT * FROM coupons WHERE created_at BETWEEN 1609459200 AND 1704067200),
o AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, * FROM m)
SELECT position, id, code, created_at, is_enable, (SELECT COUNT(*) FROM m) AS total
FROM o WHERE position BETWEEN 1 AND 20
"""


def lookup_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product id named by an order line, resolved to its product or flagged missing."""
    t = Tables(spark, tables_dir)
    keys = t.order_details.where(F.col("product_id").isNotNull()).select("product_id")
    return search.lookup_by_key(keys, t.products, "product_id", "title", "price")


LOOKUP_BY_KEY_SQL = """
SELECT k.product_id, p.id IS NOT NULL AS found, p.title, p.price
FROM (SELECT DISTINCT product_id FROM order_details WHERE product_id IS NOT NULL) k
LEFT JOIN products p ON p.id = k.product_id
"""


def lookup_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed promo of the orders matched to a coupon, ignoring case and accents."""
    t = Tables(spark, tables_dir)
    values = t.shop_orders.where(F.col("promo").isNotNull() & (F.col("promo") != "None"))
    return search.lookup_by_name(values, "promo", t.coupons, "code", "code") \
        .withColumnRenamed("id", "coupon_id").select("promo", "coupon_id", "code")


LOOKUP_BY_NAME_SQL = f"""
WITH v AS (SELECT DISTINCT promo FROM shop_orders WHERE promo IS NOT NULL AND promo <> 'None'),
c AS (SELECT {FOLD_SQL.format('code')} AS k, min(id) AS coupon_id FROM coupons GROUP BY 1)
SELECT v.promo, c.coupon_id, cc.code
FROM v LEFT JOIN c ON c.k = {FOLD_SQL.format('v.promo')} LEFT JOIN coupons cc ON cc.id = c.coupon_id
"""


def children_of_job(spark: SparkSession, tables_dir: str, min_price=500000) -> DataFrame:
    """All images of the products priced from ``min_price``."""
    t = Tables(spark, tables_dir)
    parents = t.products.where(F.col("price") >= min_price)
    return search.children_of(t.product_images, "product_id", parents).select(
        "id", "product_id", "image_url")


CHILDREN_OF_SQL = """
SELECT id, product_id, image_url FROM product_images
WHERE product_id IN (SELECT id FROM products WHERE price >= 500000)
"""


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account profiles in the session shape, without secrets."""
    return search.user_profiles(Tables(spark, tables_dir).users).select(
        "id", "created_at", "updated_at", "avatar_url", "nickname", "username", "email", "phone",
        "is_admin")


USER_PROFILES_SQL = """
SELECT id, created_at, updated_at, avatar_url, nickname, user_name AS username, email, phone, is_admin
FROM users
"""
