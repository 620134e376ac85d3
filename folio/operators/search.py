"""Catalogue, order, coupon and account lookups; sorting and paging.

Filters are plain column predicates, so they reach the Parquet scan. Pages are
planned as a top-k with an offset; only the page is then joined to its images.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.ordering import page_bounds, paginate, with_position
from folio.functions.text import contains_pattern, fold


def title_search(products: DataFrame, q: str | None) -> DataFrame:
    """Products whose title contains ``q`` ignoring case and accents (% and _ are wildcards)."""
    return products.where(contains_pattern("title", q or ""))


def optional_range_filter(df: DataFrame, column: str, lo, hi, mode: str = "reference") -> DataFrame:
    """Inclusive range filter.

    ``mode="reference"``: when ``lo`` is 0 or absent the filter is off entirely,
    whatever ``hi`` is. ``mode="corrected"``: each bound applies on its own.
    """
    if mode == "reference":
        if not lo:
            return df
        return df.where(F.col(column).between(lo, hi))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= lo)
    if hi is not None:
        cond = cond & (F.col(column) <= hi)
    return df.where(cond)


# The shop's sort choices: (column, descending).
SORTS = {
    "price,desc": ("price", True),
    "price,asc": ("price", False),
    "newest": ("created_at", True),
    "oldest": ("created_at", False),
}


def sort_order(sort: str | None) -> list[Column]:
    """The chosen order; ties (and an unknown choice) go by id ascending."""
    keys = []
    if sort in SORTS:
        column, descending = SORTS[sort]
        keys.append(F.col(column).desc() if descending else F.col(column).asc())
    return [*keys, F.col("id").asc()]


def product_sort(products: DataFrame, sort: str | None) -> DataFrame:
    """Every product with its position in the chosen order."""
    return with_position(products, sort_order(sort))


def page_metadata(df: DataFrame, limit: int | None = 20, page: int | None = 1) -> DataFrame:
    """total, pages = ceil(total / limit) (0 when limit is 0), has_prev and has_next."""
    limit, page = page_bounds(limit, page)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    pages = F.lit(0).cast("long") if limit == 0 else F.ceil(F.col("total") / F.lit(limit)).cast("long")
    return total.select(F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
                        F.col("total").cast("long").alias("total"), pages.alias("pages")) \
        .withColumn("has_prev", F.lit(page > 1)) \
        .withColumn("has_next", F.lit(page) < F.col("pages"))


def with_total(page_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach the match count to every row of a page, as a scalar subquery."""
    total = matches.select(F.count(F.lit(1)).cast("long")).scalar()
    return page_rows.withColumn("total", total)


def image_lists(images: DataFrame, keys: DataFrame, value: Column) -> DataFrame:
    """product_id → array of ``value`` of its images ordered by image id, for the given keys."""
    wanted = images.join(F.broadcast(keys.select(F.col("id").alias("product_id"))), "product_id",
                         "left_semi")
    return (wanted.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("k"), value.alias("v"))))
                 .alias("__s"))
            .select(F.col("product_id").alias("id"), F.transform("__s", lambda s: s["v"]).alias("images")))


def product_search(products: DataFrame, images: DataFrame, q: str | None = None,
                   category: str | None = None, sort: str | None = None, min_price=0, max_price=None,
                   from_date=0, to_date=9999999999, limit: int | None = 20,
                   page: int | None = 1, mode: str = "reference") -> DataFrame:
    """One page of the catalogue search with each product's image URLs and the match count.

    Title text, category, update-time range and price range combine with AND.
    A zero lower bound turns a range off (``mode="reference"``), as the shop does.
    """
    matches = title_search(products, q)
    if category:
        matches = matches.where(F.col("category_id") == category)
    matches = optional_range_filter(matches, "updated_at", from_date, to_date, mode)
    matches = optional_range_filter(matches, "price", min_price, max_price, mode)
    cut = paginate(matches.select("id", "title", "price", "created_at", "category_id"),
                   sort_order(sort), limit, page)
    # The page is bounded by ``limit`` rows; only its images are gathered.
    imgs = image_lists(images, cut, F.col("image_url"))
    out = cut.join(F.broadcast(imgs), "id", "left").withColumn(
        "images", F.coalesce(F.col("images"), F.array().cast("array<string>")))
    return with_total(out, matches).select("position", "id", "title", "price", "created_at",
                                           "category_id", "images", "total")


def created_range_page(df: DataFrame, from_date, to_date, limit, page, order: list[Column]) -> tuple:
    """Rows created from ``from_date`` (absent or zero: all rows) to ``to_date`` (absent: now)."""
    upto = F.unix_timestamp() if to_date is None else F.lit(to_date)
    matches = df if not from_date else df.where(F.col("created_at").between(F.lit(from_date), upto))
    return matches, paginate(matches, order, limit, page)


def order_search(orders: DataFrame, from_date=None, to_date=None, limit: int | None = 20,
                 page: int | None = 1, user_id: str | None = None) -> DataFrame:
    """Orders created in an inclusive range (or one user's orders), one page by id."""
    if user_id is not None:
        orders = orders.where(F.col("user_id") == user_id)
    matches, cut = created_range_page(orders, from_date, to_date, limit, page, [F.col("id").asc()])
    return with_total(cut, matches)


def coupon_search(coupons: DataFrame, from_date=None, to_date=None, limit: int | None = 20,
                  page: int | None = 1) -> DataFrame:
    """Coupons by creation time (not validity dates), one page by id."""
    matches, cut = created_range_page(coupons, from_date, to_date, limit, page, [F.col("id").asc()])
    return with_total(cut, matches)


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str, *columns: str) -> DataFrame:
    """Each distinct key with ``found`` and the matching row's columns (null when missing)."""
    rows = table.select(F.col("id").alias(key), *columns).dropDuplicates([key])
    return (keys.select(key).distinct()
            .join(rows.withColumn("found", F.lit(True)), key, "left")
            .select(key, F.coalesce("found", F.lit(False)).alias("found"), *columns))


def lookup_by_name(values: DataFrame, value_col: str, table: DataFrame, name_col: str,
                   *columns: str) -> DataFrame:
    """Match free-typed values to rows by name, ignoring case and accents; smallest id wins."""
    names = (table.withColumn("__k", fold(name_col))
             .groupBy("__k").agg(F.min_by(F.struct("id", *columns), F.col("id")).alias("__m")))
    return (values.select(value_col).distinct().withColumn("__k", fold(value_col))
            .join(names, "__k", "left").select(value_col, "__m.*"))


def children_of(child: DataFrame, fk: str, parents: DataFrame) -> DataFrame:
    """Child rows whose foreign key names one of the parents (each child at most once)."""
    return child.join(parents.select(F.col("id").alias(fk)).distinct(), fk, "left_semi")


def user_profiles(users: DataFrame, shape: str = "session") -> DataFrame:
    """Accounts without secrets. The session shape also drops status and renames user_name."""
    public = users.drop("password")
    if shape == "session":
        public = public.drop("status").withColumnRenamed("user_name", "username")
    return public
