"""Reviews from the request log: listing, per-product pages, rating statistics,
the buyer test and admission of new reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.ordering import paginate
from folio.functions.requests import distinct_requests, is_object, is_string, valid_requests


def review_submissions(events: DataFrame) -> DataFrame:
    """Valid review requests as reviews: id = seq, created_at = epoch second of ts,
    user_id, product_id, title, rating, content, published (false when absent)."""
    return valid_requests(events, ("review",),
                          ("product_id", "title", "rating", "content", "published")).select(
        F.col("seq").alias("id"), F.unix_seconds("ts").alias("created_at"), "user_id", "product_id",
        "title", "rating", "content", F.coalesce("published", F.lit(False)).alias("published"))


def created_between(reviews: DataFrame, from_date: int | None = None, to_date: int | None = None) -> DataFrame:
    """Reviews created in a range of epoch seconds, both ends included. Each bound works alone;
    a lower bound of zero is no bound, as in the shop."""
    if from_date:
        reviews = reviews.where(F.col("created_at") >= from_date)
    return reviews if to_date is None else reviews.where(F.col("created_at") <= to_date)


def review_search(reviews: DataFrame, from_date=None, to_date=None, limit: int | None = 20,
                  page: int | None = 1, product_id: str | None = None) -> DataFrame:
    """Admin list: reviews (published or not) created in range, one page by id, with total."""
    matches = reviews
    if product_id is not None:
        matches = matches.where(F.col("product_id") == product_id)
    if from_date:  # without a lower bound the shop ignores the upper one
        matches = created_between(matches, from_date, to_date)
    cut = paginate(matches, [F.col("id").asc()], limit, page)
    total = matches.select(F.count(F.lit(1)).cast("long")).scalar()
    return cut.select("position", "id", "created_at", "title", "rating", "content",
                      F.col("user_id").alias("created_by")).withColumn("total", total)


def review_pages(reviews: DataFrame, limit: int = 20, page: int = 1) -> DataFrame:
    """Page n of every product's reviews by id (positions), plus each product's total.

    The per-product row number with an upper bound is planned as a group
    limit, which Spark applies before the shuffle as well as after it.
    """
    lo, hi = (page - 1) * limit + 1, page * limit
    w = Window.partitionBy("product_id").orderBy("id")
    ranked = reviews.withColumn("position", F.row_number().over(w).cast("int")) \
        .where(F.col("position") <= hi).where(F.col("position") >= lo)
    totals = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "product_id")


def rating_page(reviews: DataFrame, products: DataFrame, users: DataFrame, from_date: int | None = None,
                to_date: int | None = None, limit: int = 20, page: int = 1) -> DataFrame:
    """The review section of every product page: one page of the reviews in a date range with mean
    rating and star shares (unpublished ones count), the published ones as ``items``, and
    paging facts. A product without reviews there has zeros and no items."""
    chosen = created_between(reviews, from_date, to_date)
    totals = chosen.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    names = users.select(F.col("id").alias("user_id"), F.col("nickname").alias("created_by"))
    item = F.struct("id", "created_at", "title", "rating", "content", "created_by")
    shown = review_pages(chosen, limit, page).join(names, "user_id", "left").groupBy("product_id").agg(
        F.avg(F.col("rating").cast("double")).alias("average"), F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("rating") == star).alias(f"stars_{star}") for star in range(1, 6)],
        F.sort_array(F.collect_list(F.when(F.col("published"), item))).alias("shown"))  # at most ``limit``
    none = F.lit(0)
    total = F.coalesce("total", none)
    pages = F.ceil(total / F.lit(limit)).cast("long")
    rate = [x for star in range(1, 6) for x in (F.lit(str(star)), F.coalesce(F.col(f"stars_{star}") / F.col("n"), F.lit(0.0)))]
    listed = products.select(F.col("id").alias("product_id")).join(totals, "product_id", "left").join(shown, "product_id", "left")
    return listed.select("product_id", total.alias("total"), pages.alias("pages"), (F.lit(page) < pages).alias("has_next"),
                         F.coalesce("average", F.lit(0.0)).alias("average_rating"), F.create_map(*rate).alias("list_rate"),
                         F.coalesce("shown", F.array()).alias("items"))


def product_review_page(reviews: DataFrame, limit: int = 20, page: int = 1, from_date: int | None = None,
                        to_date: int | None = None) -> DataFrame:
    """Visible reviews of page n per product: unpublished rows hidden after the cut."""
    return review_pages(created_between(reviews, from_date, to_date), limit, page).where("published").select(
        "product_id", "id", "position", "rating", "total")


def rating_average(reviews: DataFrame, products: DataFrame, limit: int = 20, page: int = 1,
                   mode: str = "reference", from_date: int | None = None, to_date: int | None = None) -> DataFrame:
    """Mean rating per product. ``reference``: over the page, unpublished included; 0 when
    none. ``corrected``: over all published reviews; null when none."""
    reviews = created_between(reviews, from_date, to_date)
    if mode == "reference":
        rows = review_pages(reviews, limit, page)
        default = F.lit(0.0)
    else:
        rows = reviews.where("published")
        default = F.lit(None).cast("double")
    avg = rows.groupBy("product_id").agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    return (products.select(F.col("id").alias("product_id")).join(avg, "product_id", "left")
            .select("product_id", F.coalesce("avg_rating", default).alias("avg_rating")))


def _star_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col("rating") == s).alias(f"__c{s}") for s in range(1, 6)])


def rating_distribution(reviews: DataFrame, products: DataFrame, limit: int = 20,
                        page: int = 1, from_date: int | None = None, to_date: int | None = None) -> DataFrame:
    """Share of each star 1..5 over each product's page of reviews (all five keys always)."""
    counts = _star_counts(review_pages(created_between(reviews, from_date, to_date), limit, page))
    joined = products.select(F.col("id").alias("product_id")).join(counts, "product_id", "left")

    def share(star: int):
        return F.coalesce(F.try_divide(F.col(f"__c{star}").cast("double"), F.col("__n").cast("double")),
                          F.lit(0.0))

    pairs = []
    for s in range(1, 6):
        pairs += [F.lit(str(s)), share(s)]
    return joined.select("product_id", F.create_map(*pairs).alias("shares"))


def rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Corrected statistics over all published reviews: count, mean (null when none), shares."""
    counts = _star_counts(reviews.where("published")).join(
        reviews.where("published").groupBy("product_id").agg(
            F.avg(F.col("rating").cast("double")).alias("avg_rating")), "product_id")
    joined = products.select(F.col("id").alias("product_id")).join(counts, "product_id", "left")
    return joined.select(
        "product_id", F.coalesce("__n", F.lit(0)).cast("long").alias("reviews"), "avg_rating",
        *[F.coalesce(F.try_divide(F.col(f"__c{s}").cast("double"), F.col("__n").cast("double")),
                     F.lit(0.0)).alias(f"share_{s}") for s in range(1, 6)])


def review_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of review requests whose body names a string product_id."""
    v = F.col("__v")
    return (distinct_requests(events.where(F.col("action") == "review"))
            .withColumn("__v", F.try_parse_json("body"))
            .where(is_object(v) & is_string(v, "product_id"))
            .select("user_id", F.try_variant_get(v, "$.product_id", "string").alias("product_id"))
            .distinct())


def verified_purchase(pairs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each user counts as a buyer of each product.

    ``buyer_reference`` is the shop's loose test: someone ordered the product and
    this user has some order. ``buyer_corrected``: this user ordered this product.
    """
    sold = lines.where(F.col("order_id").isNotNull()).select("product_id").distinct() \
        .withColumn("__sold", F.lit(True))
    buyers = orders.select(F.col("user_id")).distinct().withColumn("__buyer", F.lit(True))
    bought = (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
              .select(F.col("order_id").alias("id"), "product_id")
              .join(orders.select("id", "user_id"), "id")
              .select("user_id", "product_id").distinct().withColumn("__own", F.lit(True)))
    return (pairs.join(sold, "product_id", "left").join(buyers, "user_id", "left")
            .join(bought, ["user_id", "product_id"], "left")
            .select("user_id", "product_id",
                    (F.coalesce("__sold", F.lit(False)) & F.coalesce("__buyer", F.lit(False)))
                    .alias("buyer_reference"),
                    F.coalesce("__own", F.lit(False)).alias("buyer_corrected")))


def review_admission(candidates: DataFrame, products: DataFrame, users: DataFrame,
                     orders: DataFrame, lines: DataFrame, as_of: int,
                     mode: str = "reference") -> dict[str, DataFrame]:
    """Admit review candidates (reviews with id = seq), first failure wins:
    missing_product, not_buyer (the shop's loose test, or the corrected one), already_reviewed
    (an earlier accepted candidate of the same user and product).

    Returns ``results`` (seq, user_id, product_id, accepted, reason, user_name)
    ``reviews`` (accepted rows, published at ``as_of``) and ``rejects``.
    """
    pairs = candidates.select("user_id", "product_id").distinct()
    verdict = verified_purchase(pairs, orders, lines)
    buyer = "buyer_reference" if mode == "reference" else "buyer_corrected"
    known = products.select(F.col("id").alias("product_id")).withColumn("__known", F.lit(True))
    checked = (candidates.join(known, "product_id", "left")
               .join(verdict.select("user_id", "product_id", buyer), ["user_id", "product_id"], "left"))
    passes = F.col("__known").isNotNull() & F.coalesce(F.col(buyer), F.lit(False))
    first = Window.partitionBy("user_id", "product_id").orderBy("id")
    checked = checked.withColumn("__first", F.when(passes, F.row_number().over(first)))
    reason = (F.when(F.col("__known").isNull(), F.lit("missing_product"))
              .when(~F.coalesce(F.col(buyer), F.lit(False)), F.lit("not_buyer"))
              .when(F.col("__first") > 1, F.lit("already_reviewed")))
    nick = users.select(F.col("id").alias("user_id"), F.col("nickname").alias("__nick"))
    out = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .join(nick, "user_id", "left")
    results = out.select(F.col("id").alias("seq"), "user_id", "product_id", "accepted", "reason",
                         F.when(F.col("accepted"), F.col("__nick")).alias("user_name"))
    accepted = out.where("accepted").select(
        F.col("id").cast("string").alias("id"), "created_at", F.col("__nick").alias("user_name"),
        "title", "rating", F.lit(True).alias("published"), F.lit(as_of).cast("long").alias("published_at"),
        "content", "product_id", "user_id")
    return {"results": results, "reviews": accepted, "rejects": results.where(~F.col("accepted"))}
