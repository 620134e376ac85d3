"""Order lines as the shop counts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Order lines with repeated deliveries (rows sharing an id) counted once.

    Only ``id`` and the requested columns are kept, so the de-duplicating
    shuffle carries no more than needed. Copies are exact, so any copy will do.
    """
    cols = ["id", *[c for c in columns if c != "id"]]
    # Copies are exact, so de-duplicating the projected columns equals keeping
    # one row per id, and plans as a hash aggregate with a map-side combine.
    return lines.select(*cols).distinct()


def sold_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines that name a product (lines of removed products are left out)."""
    return distinct_lines(lines.where(F.col("product_id").isNotNull()), "product_id", *columns)


def net_amount() -> F.Column:
    """quantity × (price − discount): a line's money after its per-unit discount."""
    return F.col("quantity") * (F.col("price") - F.col("discount"))
