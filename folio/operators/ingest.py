"""Ingesting raw exports: order lines and the request log.

Both drop repeated deliveries, send unusable rows to quarantine with a reason,
and append only rows the target does not hold yet, so re-runs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.requests import REQUEST_COLUMNS, distinct_requests, parse_requests

SMALLINT_MAX = 32767


def split_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) order lines: one row per id; a line is invalid when its order
    is missing or its quantity is outside 1..32767 (lines of removed products are valid)."""
    distinct = lines.distinct()
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
              .when(~F.col("quantity").between(1, SMALLINT_MAX) | F.col("quantity").isNull(),
                    F.lit("quantity_out_of_range")))
    checked = distinct.withColumn("reason", reason)
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def split_requests(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests, quarantine) from the raw request log, one row per seq. A quantity
    that the stored integer column cannot hold becomes null; its request stays valid."""
    parsed = parse_requests(distinct_requests(events), keep=("body",)) \
        .withColumn("quantity", F.col("quantity").try_cast("int"))
    typed = parsed.where("valid").select("seq", "ts", "user_id", "action",
                                         *[name for name, _ in REQUEST_COLUMNS])
    quarantine = parsed.where(~F.col("valid")).select("seq", "ts", "user_id", "action", "body",
                                                      F.col("problem").alias("reason"))
    return typed, quarantine
