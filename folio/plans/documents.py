"""Document jobs over a folder of shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from folio.operators import documents
from folio.session import scratch_path
from folio.sources.files import json_export, json_import
from folio.sources.tables import Tables


def product_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin catalogue documents: each product with author, publisher, category and its images."""
    t = Tables(spark, tables_dir)
    return documents.product_documents(t.products, t.authors, t.publishers, t.categories,
                                       t.product_images).select(
        "id", "title", "price", "discount", "quantity", "created_at", "updated_at", "author",
        "publisher", "category", "images")


def product_thumbnail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's cover: the image with the smallest id, or the default cover."""
    t = Tables(spark, tables_dir)
    return documents.product_thumbnail(t.products, t.product_images)


PRODUCT_THUMBNAIL_SQL = f"""
SELECT p.id AS product_id, coalesce(
  (SELECT arg_min(image_url, id) FROM product_images i WHERE i.product_id = p.id),
  '{documents.DEFAULT_COVER}') AS thumbnail
FROM products p
"""


def receipt_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock receipts beside their product's title, sale price and thumbnail."""
    t = Tables(spark, tables_dir)
    return documents.receipt_documents(t.product_cost, t.products, t.product_images)


RECEIPT_DOCUMENTS_SQL = f"""
SELECT c.id, c.created_at, c.quantity, c.cost, c.product_id, p.title, p.price, coalesce(
  (SELECT arg_min(image_url, id) FROM product_images i WHERE i.product_id = p.id),
  '{documents.DEFAULT_COVER}') AS thumbnail
FROM product_cost c JOIN products p ON p.id = c.product_id
"""


def order_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-history summaries: order header facts and its lines with product names."""
    t = Tables(spark, tables_dir)
    return documents.order_summaries(t.shop_orders, t.order_details, t.products)


ORDER_DOCUMENT_SCHEMA = (
    "id string, created_at bigint, status int, subtotal decimal(18,2), item_discount decimal(18,2), "
    "shipping decimal(18,2), promo string, discount decimal(18,2), grand_total decimal(18,2), "
    "user_id string, address struct<id:string,name:string,phone:string,address:string,city:string,"
    "state:string,district:string>, items array<" + documents.ORDER_ITEM_TYPE + ">"
)


def order_documents_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every order document as JSON Lines and return what reading them back gives."""
    t = Tables(spark, tables_dir)
    docs = documents.order_documents(t.shop_orders, t.order_details, t.address, t.products)
    path = scratch_path(spark, "order-documents")
    json_export(docs, path)
    return json_import(spark, path, StructType.fromDDL(ORDER_DOCUMENT_SCHEMA))


# Nested results, stated in DuckDB SQL for tests.
ORDER_SUMMARIES_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, product_id, quantity, price, discount FROM order_details
           WHERE order_id IS NOT NULL),
i AS (SELECT l.order_id, list(struct_pack(price := l.price, quantity := l.quantity,
             discount := l.discount, product_name := p.title) ORDER BY l.id) AS items
      FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY l.order_id)
SELECT o.id, o.created_at, o.status, o.grand_total, o.user_id, coalesce(i.items, []) AS items
FROM shop_orders o LEFT JOIN i ON i.order_id = o.id
"""

PRODUCT_DOCUMENTS_SQL = """
WITH i AS (SELECT product_id, list(struct_pack(id := id, url := image_url) ORDER BY id) AS images
           FROM product_images WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id, p.title, p.price, p.discount, p.quantity, p.created_at, p.updated_at,
       CASE WHEN a.id IS NULL THEN NULL ELSE struct_pack(id := a.id, name := a.name) END AS author,
       CASE WHEN b.id IS NULL THEN NULL ELSE struct_pack(id := b.id, name := b.name, created_at := b.created_at) END AS publisher,
       CASE WHEN c.id IS NULL THEN NULL ELSE struct_pack(id := c.id, name := c.name, created_at := c.created_at) END AS category,
       coalesce(i.images, []) AS images
FROM products p LEFT JOIN authors a ON a.id = p.author_id LEFT JOIN publishers b ON b.id = p.publisher_id
LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN i ON i.product_id = p.id
"""

ORDER_DOCUMENTS_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, product_id, quantity, price, discount FROM order_details
           WHERE order_id IS NOT NULL),
i AS (SELECT l.order_id, list(struct_pack(id := l.id, quantity := l.quantity, price := l.price,
             discount := l.discount, product := CASE WHEN p.id IS NULL THEN NULL ELSE
             struct_pack(id := p.id, title := p.title, price := p.price) END) ORDER BY l.id) AS items
      FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY l.order_id)
SELECT o.id, o.created_at, o.status, o.subtotal, o.item_discount, o.shipping, o.promo, o.discount,
       o.grand_total, o.user_id,
       CASE WHEN a.id IS NULL THEN NULL ELSE struct_pack(id := a.id, name := a.name, phone := a.phone,
         address := a.address, city := a.city, state := a.state, district := a.district) END AS address,
       coalesce(i.items, []) AS items
FROM shop_orders o LEFT JOIN address a ON a.id = o.address_id LEFT JOIN i ON i.order_id = o.id
"""
