"""Nested documents: products with their dimensions and images, orders with their
lines, carts and receipts with thumbnails.

Child lists are built with one grouped ``collect_list`` per parent key (an
order's lines, a product's images), sorted by child id, then joined to the
parents. Dimension tables of fixed size (authors, publishers, categories) are
left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.lines import distinct_lines

DEFAULT_COVER = "http://localhost:5000/images/default_book_cover.jpg"


def sorted_children(children: DataFrame, parent_key: str, child_key: str, item: Column,
                    name: str) -> DataFrame:
    """parent_key → array of ``item`` ordered by ``child_key``."""
    return (children.groupBy(parent_key)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(child_key).alias("__k"),
                                                       item.alias("__v")))).alias("__s"))
            .select(parent_key, F.transform("__s", lambda s: s["__v"]).alias(name)))


def empty_if_null(col: str, element_type: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{element_type}>")).alias(col)


def product_thumbnail(products: DataFrame, images: DataFrame,
                      default_url: str = DEFAULT_COVER) -> DataFrame:
    """product_id and the URL of its image with the smallest id, or the default cover."""
    first = (images.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.min_by("image_url", "id").alias("thumbnail")))
    return (products.select(F.col("id").alias("product_id"))
            .join(first, "product_id", "left")
            .select("product_id", F.coalesce("thumbnail", F.lit(default_url)).alias("thumbnail")))


def product_documents(products: DataFrame, authors: DataFrame, publishers: DataFrame,
                      categories: DataFrame, images: DataFrame, shape: str = "admin") -> DataFrame:
    """Each product with author {id, name}, publisher and category {id, name, created_at}
    and its images by image id ({id, url} for ``admin``, URLs for ``public``). The ``mini``
    shape keeps only id, title, price and the {id, url} images."""
    author = authors.select(F.col("id").alias("author_id"),
                            F.struct("id", "name").alias("author"))
    publisher = publishers.select(F.col("id").alias("publisher_id"),
                                  F.struct("id", "name", "created_at").alias("publisher"))
    category = categories.select(F.col("id").alias("category_id"),
                                 F.struct("id", "name", "created_at").alias("category"))
    if shape == "public":
        item, itype = F.col("image_url"), "string"
    else:
        item, itype = F.struct("id", F.col("image_url").alias("url")), "struct<id:string,url:string>"
    imgs = sorted_children(images.where(F.col("product_id").isNotNull()), "product_id", "id", item,
                           "images").withColumnRenamed("product_id", "id")
    if shape == "mini":
        return (products.select("id", "title", "price").join(imgs, "id", "left")
                .withColumn("images", empty_if_null("images", itype)))
    return (products.join(author, "author_id", "left").join(publisher, "publisher_id", "left")
            .join(category, "category_id", "left").join(imgs, "id", "left")
            .withColumn("images", empty_if_null("images", itype)))


def order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """order_id → its distinct lines ordered by line id, each embedding {id, title, price}
    of the current product (null when missing)."""
    distinct = distinct_lines(lines.where(F.col("order_id").isNotNull()), "order_id", "product_id",
                              "quantity", "price", "discount")
    product = products.select(F.col("id").alias("product_id"),
                              F.struct("id", "title", "price").alias("product"))
    with_product = distinct.join(product, "product_id", "left")
    item = F.struct("id", "quantity", "price", "discount", "product")
    return sorted_children(with_product, "order_id", "id", item, "items")


ORDER_ITEM_TYPE = ("struct<id:string,quantity:int,price:decimal(18,2),discount:decimal(18,2),"
                   "product:struct<id:string,title:string,price:decimal(18,2)>>")


def order_documents(orders: DataFrame, lines: DataFrame, address: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Order headers with the nested address and lines that embed the current product."""
    addr = address.select(F.col("id").alias("address_id"),
                          F.struct("id", "name", "phone", "address", "city", "state", "district")
                          .alias("address"))
    items = order_items(lines, products).withColumnRenamed("order_id", "id")
    return (orders.join(addr, "address_id", "left").join(items, "id", "left")
            .select("id", "created_at", "status", "subtotal", "item_discount", "shipping", "promo",
                    "discount", "grand_total", "user_id", "address",
                    empty_if_null("items", ORDER_ITEM_TYPE)))


def order_summaries(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Header facts plus items {price, quantity, discount, product_name} by line id."""
    distinct = distinct_lines(lines.where(F.col("order_id").isNotNull()), "order_id", "product_id",
                              "quantity", "price", "discount")
    names = products.select(F.col("id").alias("product_id"), F.col("title").alias("product_name"))
    items = sorted_children(distinct.join(names, "product_id", "left"), "order_id", "id",
                            F.struct("price", "quantity", "discount", "product_name"), "items") \
        .withColumnRenamed("order_id", "id")
    itype = "struct<price:decimal(18,2),quantity:int,discount:decimal(18,2),product_name:string>"
    return (orders.select("id", "created_at", "status", "grand_total", "user_id")
            .join(items, "id", "left").withColumn("items", empty_if_null("items", itype)))


def cart_documents(items: DataFrame, products: DataFrame, images: DataFrame,
                   default_url: str = DEFAULT_COVER) -> DataFrame:
    """Each non-empty cart's lines by product id, with the product's current title, price,
    discount and thumbnail. ``items`` has cart_id, product_id, quantity; one beyond the
    largest bigint is shown as that."""
    thumbs = product_thumbnail(products, images, default_url)
    current = products.select(F.col("id").alias("product_id"), "title", "price", "discount")
    lines = items.join(current, "product_id").join(thumbs, "product_id", "left")
    item = F.struct("product_id", "title", "price", "discount",
                    F.least("quantity", F.lit((1 << 63) - 1)).cast("long").alias("quantity"), "thumbnail")
    return sorted_children(lines, "cart_id", "product_id", item, "items")


def receipt_documents(costs: DataFrame, products: DataFrame, images: DataFrame,
                      default_url: str = DEFAULT_COVER) -> DataFrame:
    """Receipts of existing products beside the product's title, sale price and thumbnail."""
    current = products.select(F.col("id").alias("product_id"), "title", "price")
    thumbs = product_thumbnail(products, images, default_url)
    return (costs.select("id", "created_at", "quantity", "cost", "product_id")
            .join(current, "product_id").join(thumbs, "product_id", "left")
            .select("id", "created_at", "quantity", "cost", "product_id", "title", "price",
                    "thumbnail"))
