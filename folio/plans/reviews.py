"""Review jobs over the request log and order tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import reviews
from folio.sources.files import saved
from folio.sources.tables import Tables

ADMISSION_AS_OF = 1704067200
RATED = (1625097600, 1696118399)  # first and last second


def _reviews(t: Tables) -> DataFrame:
    return reviews.review_submissions(t.shop_events)


def review_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin review list: reviews created in 2022, page 3 of 20, with the match count."""
    return reviews.review_search(_reviews(Tables(spark, tables_dir)), 1640995200, 1672531199, 20, 3)


def product_review_page_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (2 per page) of every product's reviews, unpublished ones hidden after the cut."""
    return reviews.product_review_page(_reviews(Tables(spark, tables_dir)), limit=2, page=1)


def product_rating_page_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 reviews of every product from July 2021 to the end of September 2023, with their ratings."""
    t = Tables(spark, tables_dir)
    return reviews.rating_page(_reviews(t), t.products, t.users, *RATED)


def rating_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per product over its first page of reviews, as the shop shows it."""
    t = Tables(spark, tables_dir)
    return reviews.rating_average(_reviews(t), t.products, 20, 1)


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each star per product over its first page of reviews."""
    t = Tables(spark, tables_dir)
    return reviews.rating_distribution(_reviews(t), t.products, 20, 1)


def rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected rating statistics per product over all published reviews."""
    t = Tables(spark, tables_dir)
    return reviews.rating_summary(_reviews(t), t.products)


def verified_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reviewing user and product: buyer by the shop's loose test and by the corrected one."""
    t = Tables(spark, tables_dir)
    return reviews.verified_purchase(reviews.review_pairs(t.shop_events), t.shop_orders, t.order_details)


def _admission(spark: SparkSession, tables_dir: str, mode: str, target: str | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    found = reviews.review_admission(_reviews(t), t.products, t.users, t.shop_orders, t.order_details,
                                     ADMISSION_AS_OF, mode)
    return saved(spark, found, "review-admission", target)["results"]


def review_admission_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Review requests admitted or rejected with the first failed check. Writes the
    published reviews and the rejects."""
    return _admission(spark, tables_dir, "reference", target)


def review_admission_corrected_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Admission of reviews only from users who ordered that very product. Writes the
    published reviews and the rejects."""
    return _admission(spark, tables_dir, "corrected", target)


# Valid review requests parsed in DuckDB: a JSON object with string title, content and
# product_id and a whole rating 1..5; repeated seq once.
REVIEWS_SQL = """
SELECT seq AS id, CAST(floor(epoch(ts)) AS BIGINT) AS created_at, user_id, b->>'product_id' AS product_id,
       b->>'title' AS title, CAST(b->>'rating' AS INTEGER) AS rating, b->>'content' AS content,
       coalesce(CASE WHEN json_type(b, 'published') = 'BOOLEAN' THEN CAST(b->>'published' AS BOOLEAN) END, false) AS published
FROM (SELECT DISTINCT seq, ts, user_id, action, try_cast(body AS JSON) AS b FROM shop_events WHERE action = 'review')
WHERE json_type(b) = 'OBJECT' AND json_type(b, 'title') = 'VARCHAR' AND json_type(b, 'content') = 'VARCHAR'
  AND json_type(b, 'product_id') = 'VARCHAR'
  AND json_type(b, 'rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(b->>'rating' AS DOUBLE) IN (1, 2, 3, 4, 5)
"""

REVIEW_SEARCH_SQL = f"""
WITH r AS ({REVIEWS_SQL}), m AS (SELECT * FROM r WHERE created_at BETWEEN 1640995200 AND 1672531199),
o AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, * FROM m)
SELECT position, id, created_at, title, rating, content, user_id AS created_by, (SELECT COUNT(*) FROM m) AS total
FROM o WHERE position BETWEEN 41 AND 60
"""

PRODUCT_REVIEW_PAGE_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
o AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY id) AS INTEGER) AS position,
             COUNT(*) OVER (PARTITION BY product_id) AS total FROM r)
SELECT product_id, id, position, rating, total FROM o WHERE position <= 2 AND published
"""

RATING_AVERAGE_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY id) AS position FROM r),
a AS (SELECT product_id, AVG(rating) AS a FROM o WHERE position <= 20 GROUP BY 1)
SELECT p.id AS product_id, coalesce(a.a, 0.0) AS avg_rating FROM products p LEFT JOIN a ON a.product_id = p.id
"""

RATING_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ({REVIEWS_SQL}) WHERE published),
a AS (SELECT product_id, COUNT(*) AS n, AVG(rating) AS a,
             COUNT(*) FILTER (rating = 1) AS c1, COUNT(*) FILTER (rating = 2) AS c2,
             COUNT(*) FILTER (rating = 3) AS c3, COUNT(*) FILTER (rating = 4) AS c4,
             COUNT(*) FILTER (rating = 5) AS c5 FROM r GROUP BY 1)
SELECT p.id AS product_id, coalesce(n, 0) AS reviews, a AS avg_rating,
       coalesce(c1 / n, 0.0) AS share_1, coalesce(c2 / n, 0.0) AS share_2, coalesce(c3 / n, 0.0) AS share_3,
       coalesce(c4 / n, 0.0) AS share_4, coalesce(c5 / n, 0.0) AS share_5
FROM products p LEFT JOIN a ON a.product_id = p.id
"""

VERIFIED_PURCHASE_SQL = """
WITH p AS (SELECT DISTINCT user_id, b->>'product_id' AS product_id
           FROM (SELECT DISTINCT seq, user_id, try_cast(body AS JSON) AS b FROM shop_events WHERE action = 'review')
           WHERE json_type(b) = 'OBJECT' AND json_type(b, 'product_id') = 'VARCHAR')
SELECT user_id, product_id,
  (product_id IN (SELECT product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
   AND user_id IN (SELECT user_id FROM shop_orders)) AS buyer_reference,
  EXISTS (SELECT 1 FROM order_details l JOIN shop_orders o ON o.id = l.order_id
          WHERE l.product_id = p.product_id AND o.user_id = p.user_id) AS buyer_corrected
FROM p
"""

REVIEW_ADMISSION_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
c AS (SELECT r.*, r.product_id IN (SELECT id FROM products) AS known,
        (r.product_id IN (SELECT product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
         AND r.user_id IN (SELECT user_id FROM shop_orders)) AS buyer FROM r),
d AS (SELECT *, CASE WHEN known AND buyer THEN ROW_NUMBER() OVER (PARTITION BY user_id, product_id, known AND buyer ORDER BY id) END AS k FROM c),
e AS (SELECT *, CASE WHEN NOT known THEN 'missing_product' WHEN NOT buyer THEN 'not_buyer'
                     WHEN k > 1 THEN 'already_reviewed' END AS reason FROM d)
SELECT e.id AS seq, e.user_id, product_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN u.nickname END AS user_name
FROM e LEFT JOIN users u ON u.id = e.user_id
"""

# Shares of each star over each product's first page (20) of reviews; a map, so it is
# compared in tests rather than registered.
RATING_DISTRIBUTION_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY id) AS position FROM r),
a AS (SELECT product_id, COUNT(*) AS n, COUNT(*) FILTER (rating = 1) AS c1, COUNT(*) FILTER (rating = 2) AS c2,
             COUNT(*) FILTER (rating = 3) AS c3, COUNT(*) FILTER (rating = 4) AS c4,
             COUNT(*) FILTER (rating = 5) AS c5 FROM o WHERE position <= 20 GROUP BY 1)
SELECT p.id AS product_id,
       MAP {{'1': coalesce(c1 / n, 0.0), '2': coalesce(c2 / n, 0.0), '3': coalesce(c3 / n, 0.0),
             '4': coalesce(c4 / n, 0.0), '5': coalesce(c5 / n, 0.0)}} AS shares
FROM products p LEFT JOIN a ON a.product_id = p.id
"""

PRODUCT_RATING_PAGE_SQL = f"""
WITH r AS (SELECT * FROM ({REVIEWS_SQL}) WHERE created_at BETWEEN {RATED[0]} AND {RATED[1]}),
o AS (SELECT r.*, u.nickname, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY r.id) AS position,
             COUNT(*) OVER (PARTITION BY product_id) AS total FROM r LEFT JOIN users u ON u.id = r.user_id),
a AS (SELECT product_id, any_value(total) AS total, AVG(rating) AS average,
             {", ".join(f"COUNT(*) FILTER (rating = {star}) / COUNT(*) AS s{star}" for star in range(1, 6))},
             array_agg({{'id': id, 'created_at': created_at, 'title': title, 'rating': rating, 'content': content, 'created_by': nickname}}
                       ORDER BY id) FILTER (published) AS items
      FROM o WHERE position <= 20 GROUP BY 1)
SELECT p.id AS product_id, coalesce(total, 0) AS total, CAST(ceil(coalesce(total, 0) / 20) AS BIGINT) AS pages,
       coalesce(total, 0) > 20 AS has_next, coalesce(average, 0.0) AS average_rating,
       {{{", ".join(f"'{star}': coalesce(s{star}, 0.0)" for star in range(1, 6))}}} AS list_rate, coalesce(items, []) AS items
FROM products p LEFT JOIN a ON a.product_id = p.id
"""
