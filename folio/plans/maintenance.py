"""Maintenance jobs over the shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import maintenance, reviews
from folio.sources.files import saved
from folio.sources.tables import Tables


def normalize_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts normalised as on sign-up: trimmed lower-case log-in name, lower-case e-mail, admin flag."""
    return maintenance.normalize_users(Tables(spark, tables_dir).users).select(
        "id", "user_name", "email", "is_admin")


NORMALIZE_USERS_SQL = r"""
SELECT id, lower(regexp_replace(user_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS user_name,
       lower(email) AS email, coalesce(is_admin, false) AS is_admin
FROM users
"""


def delete_cascade_job(spark: SparkSession, tables_dir: str, n_roots: int = 5,
                       target: str | None = None) -> DataFrame:
    """Delete the ``n_roots`` publishers with the smallest ids and everything beneath them;
    products with reviews restrict. Writes the new snapshot and returns the per-root summary."""
    t = Tables(spark, tables_dir)
    roots = t.publishers.select("id").orderBy("id").limit(n_roots)
    restricted = reviews.review_pairs(t.shop_events).select("product_id")
    out = maintenance.delete_publishers(t.publishers, t.products, t.product_images, t.product_cost,
                                        t.order_details, roots, restricted)
    return saved(spark, out, "delete-cascade", target)["summary"]


DELETE_CASCADE_SQL = """
WITH roots AS (SELECT id FROM publishers ORDER BY id LIMIT 5),
rv AS (SELECT DISTINCT b->>'product_id' AS product_id
       FROM (SELECT DISTINCT seq, try_cast(body AS JSON) AS b FROM shop_events WHERE action = 'review')
       WHERE json_type(b) = 'OBJECT' AND json_type(b, 'product_id') = 'VARCHAR'),
under AS (SELECT p.id AS product_id, p.publisher_id FROM products p WHERE p.publisher_id IN (SELECT id FROM roots)),
blocked AS (SELECT DISTINCT publisher_id FROM under WHERE product_id IN (SELECT product_id FROM rv)),
gone AS (SELECT * FROM under WHERE publisher_id NOT IN (SELECT publisher_id FROM blocked))
SELECT r.id AS publisher_id, r.id NOT IN (SELECT publisher_id FROM blocked) AS deleted,
  (SELECT COUNT(*) FROM gone g WHERE g.publisher_id = r.id) AS products_removed,
  (SELECT COUNT(*) FROM product_images i JOIN gone g ON g.product_id = i.product_id WHERE g.publisher_id = r.id) AS images_removed,
  (SELECT COUNT(*) FROM order_details l JOIN gone g ON g.product_id = l.product_id WHERE g.publisher_id = r.id) AS lines_removed,
  (SELECT COUNT(*) FROM product_cost c JOIN gone g ON g.product_id = c.product_id WHERE g.publisher_id = r.id) AS receipts_nulled
FROM roots r
"""


def catalogue_merge_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge categories and publishers entered more than once under the same name. Writes both and
    the products with their new references, and reports every entry."""
    t = Tables(spark, tables_dir)
    merged = saved(spark, maintenance.catalogue_merge(t.categories, t.publishers, t.products), "catalogue-merge", target)
    report = lambda table, entries, column: maintenance.merge_report(entries, column, t.products, merged["products"]).select(F.lit(table).alias("table_name"), "*")
    return report("categories", t.categories, "category_id").unionByName(report("publishers", t.publishers, "publisher_id"))


CATALOGUE_MERGE_SQL = r"""
WITH e AS (SELECT 'categories' AS table_name, id, name FROM categories UNION ALL SELECT 'publishers', id, name FROM publishers),
n AS (SELECT table_name, id, replace(strip_accents(lower(trim(regexp_replace(name, '\s+', ' ', 'g')))), 'đ', 'd') AS name FROM e),
k AS (SELECT table_name, id, min(id) OVER (PARTITION BY table_name, name) AS kept_id FROM n),
u AS (SELECT 'categories' AS table_name, category_id AS id FROM products UNION ALL SELECT 'publishers', publisher_id FROM products),
b AS (SELECT k.*, COUNT(u.id) AS products_before FROM k LEFT JOIN u USING (table_name, id) GROUP BY ALL)
SELECT *, CAST(CASE WHEN id = kept_id THEN SUM(products_before) OVER (PARTITION BY table_name, kept_id) ELSE 0 END AS BIGINT) AS products_after FROM b
"""
