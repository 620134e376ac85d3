"""Declared schemas of the shop's tables.

Every read applies one of these; nothing is inferred. Money is exact
``decimal(18,2)``, times are epoch seconds as ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(38, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, M = StringType(), LongType(), IntegerType(), BooleanType(), MONEY

SCHEMAS: dict[str, StructType] = {
    "categories": _s(("id", S), ("name", S), ("created_at", L)),
    "publishers": _s(("id", S), ("name", S), ("created_at", L)),
    "authors": _s(("id", S), ("name", S), ("picture", S), ("info", S), ("created_at", L)),
    "coupons": _s(("id", S), ("created_at", L), ("updated_at", L), ("code", S), ("description", S),
                  ("value", M), ("max_value", M), ("amount", I), ("start_date", L), ("end_date", L),
                  ("is_enable", B)),
    "users": _s(("id", S), ("created_at", L), ("updated_at", L), ("avatar_url", S), ("nickname", S),
                ("user_name", S), ("password", S), ("email", S), ("phone", S), ("status", B),
                ("is_admin", B)),
    "address": _s(("id", S), ("created_at", L), ("user_id", S), ("default", B), ("name", S),
                  ("phone", S), ("email", S), ("address", S), ("city", S), ("state", S),
                  ("district", S)),
    "products": _s(("id", S), ("created_at", L), ("updated_at", L), ("title", S), ("price", M),
                   ("publish_year", I), ("page_number", I), ("quantity", I), ("quotes_about", S),
                   ("discount", M), ("start_at", L), ("end_at", L), ("author_id", S),
                   ("publisher_id", S), ("category_id", S)),
    "product_images": _s(("id", S), ("image_url", S), ("filename", S), ("product_id", S)),
    "product_cost": _s(("id", S), ("created_at", L), ("cost", M), ("quantity", I), ("total", M),
                       ("content", S), ("product_id", S)),
    "shop_orders": _s(("id", S), ("created_at", L), ("updated_at", L), ("status", I),
                      ("subtotal", M), ("item_discount", M), ("tax", M), ("shipping", M),
                      ("total", M), ("promo", S), ("discount", M), ("grand_total", M),
                      ("content", S), ("user_id", S), ("address_id", S)),
    "order_details": _s(("id", S), ("created_at", L), ("updated_at", L), ("product_id", S),
                        ("order_id", S), ("price", M), ("quantity", I), ("discount", M),
                        ("content", S)),
    "shop_events": _s(("seq", L), ("ts", TimestampType()), ("user_id", S), ("action", S),
                      ("body", S)),
    # Tables the shop keeps that are derived here from the request log.
    "tokens": _s(("jti", S), ("token_type", S), ("user_identity", S), ("revoked", B),
                 ("expires", L)),
    "reviews": _s(("id", S), ("created_at", L), ("user_name", S), ("title", S), ("rating", I),
                  ("published", B), ("published_at", L), ("content", S), ("product_id", S),
                  ("user_id", S)),
    "carts": _s(("id", S), ("created_at", L), ("updated_at", L), ("subtotal", M),
                ("item_discount", M), ("tax", M), ("shipping", M), ("total", M), ("promo", S),
                ("discount", M), ("grand_total", M), ("content", S), ("user_id", S)),
    "cart_items": _s(("id", S), ("created_at", L), ("updated_at", L), ("price", M), ("discount", M),
                     ("quantity", I), ("content", S), ("product_id", S), ("cart_id", S)),
}

# Shop tables that have a stored file per table.
SHOP_TABLES = (
    "categories", "publishers", "authors", "coupons", "users", "address", "products",
    "product_images", "product_cost", "shop_orders", "order_details", "shop_events",
)

# Columns a partial update may change, per table; everything else is fixed.
PATCHABLE = {
    "products": ("title", "publish_year", "page_number", "quotes_about", "discount", "start_at",
                 "end_at", "author_id", "publisher_id", "category_id"),
    "coupons": ("code", "description", "value", "max_value", "start_date", "end_date", "amount",
                "is_enable"),
    "users": ("nickname", "phone", "email", "is_admin"),
    "address": ("name", "default", "phone", "email", "address", "city", "state", "district"),
    "authors": ("name", "picture", "info"),
    "categories": ("name",),
    "publishers": ("name",),
}
