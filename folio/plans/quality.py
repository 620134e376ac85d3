"""Validation and audit jobs over the shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.requests import distinct_requests
from folio.operators import quality
from folio.sources.tables import Tables

# Declared text lengths (characters) and small-integer columns of the source database.
DECLARED_LENGTHS = {
    "users": {"user_name": 80, "email": 100, "phone": 20},
    "coupons": {"code": 20},
    "shop_orders": {"promo": 40},
}
DECLARED_RANGES = {
    "order_details": {"quantity": quality.SMALLINT},
    "shop_orders": {"status": quality.SMALLINT},
    "coupons": {"amount": quality.SMALLINT},
}
UNIQUE_KEYS = {"users": "user_name", "coupons": "code"}


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request body checked against its action's rule set, with the failed rules."""
    return quality.validate_records(Tables(spark, tables_dir).shop_events)


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of lines, orders, users and coupons that break the source database's constraints."""
    t = Tables(spark, tables_dir)
    tables = {"order_details": t.order_details, "shop_orders": t.shop_orders, "users": t.users,
              "coupons": t.coupons}
    return quality.check_constraints(tables, DECLARED_LENGTHS, DECLARED_RANGES, UNIQUE_KEYS)


def check_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order or product is missing, with the first missing parent."""
    t = Tables(spark, tables_dir)
    return quality.check_references(t.order_details, t.shop_orders, t.products)


def permitted_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged change: is the actor active, an admin, allowed to edit the review."""
    t = Tables(spark, tables_dir)
    changes = distinct_requests(t.shop_events).select("seq", "user_id", "action")
    return quality.permitted_changes(changes, t.users, quality.first_created_id(t.users))


CHECK_REFERENCES_SQL = """
SELECT DISTINCT id, CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders) THEN 'missing_order'
                         ELSE 'missing_product' END AS failure
FROM order_details
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM shop_orders)
   OR product_id IS NULL OR product_id NOT IN (SELECT id FROM products)
"""

PERMITTED_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, action FROM shop_events)
SELECT seq, coalesce(u.status, false) AS active, coalesce(u.is_admin, false) AS admin,
       action = 'review' AS may_edit_review
FROM c LEFT JOIN users u ON u.id = c.user_id
"""

_FOLD = "replace(strip_accents(lower({})), 'đ', 'd')"

CHECK_CONSTRAINTS_SQL = f"""
WITH v AS (
  SELECT 'order_details' t, id, 'not_null' r, 'id' c FROM order_details WHERE id IS NULL
  UNION ALL SELECT 'shop_orders', id, 'not_null', 'id' FROM shop_orders WHERE id IS NULL
  UNION ALL SELECT 'users', id, 'not_null', 'id' FROM users WHERE id IS NULL
  UNION ALL SELECT 'coupons', id, 'not_null', 'id' FROM coupons WHERE id IS NULL
  UNION ALL SELECT 'order_details', id, 'length', 'id' FROM order_details WHERE length(id) > 40
  UNION ALL SELECT 'shop_orders', id, 'length', 'id' FROM shop_orders WHERE length(id) > 40
  UNION ALL SELECT 'users', id, 'length', 'id' FROM users WHERE length(id) > 40
  UNION ALL SELECT 'coupons', id, 'length', 'id' FROM coupons WHERE length(id) > 40
  UNION ALL SELECT 'users', id, 'length', 'user_name' FROM users WHERE length(user_name) > 80
  UNION ALL SELECT 'users', id, 'length', 'email' FROM users WHERE length(email) > 100
  UNION ALL SELECT 'users', id, 'length', 'phone' FROM users WHERE length(phone) > 20
  UNION ALL SELECT 'coupons', id, 'length', 'code' FROM coupons WHERE length(code) > 20
  UNION ALL SELECT 'shop_orders', id, 'length', 'promo' FROM shop_orders WHERE length(promo) > 40
  UNION ALL SELECT 'order_details', id, 'range', 'quantity' FROM order_details WHERE quantity NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'shop_orders', id, 'range', 'status' FROM shop_orders WHERE status NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'coupons', id, 'range', 'amount' FROM coupons WHERE amount NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'order_details', id, 'primary_key', 'id' FROM order_details WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', id, 'primary_key', 'id' FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'users', id, 'primary_key', 'id' FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'coupons', id, 'primary_key', 'id' FROM coupons WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'users', id, 'unique_key', 'user_name' FROM users WHERE {_FOLD.format('user_name')} IN
     (SELECT {_FOLD.format('user_name')} FROM users GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'coupons', id, 'unique_key', 'code' FROM coupons WHERE {_FOLD.format('code')} IN
     (SELECT {_FOLD.format('code')} FROM coupons GROUP BY 1 HAVING COUNT(*) > 1))
SELECT DISTINCT t AS table_name, id AS row_id, r AS rule, c AS column_name FROM v
"""
