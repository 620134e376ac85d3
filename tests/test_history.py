"""Price periods and repeated coupon use: against SQL, and with groups that span several blocks."""

import pytest

from folio.functions import ordering
from folio.operators import reports
from folio.plans import inventory as stock_jobs
from folio.plans import reports as report_jobs
from helpers import make_df
from oracle import assert_same


def test_price_history_matches_sql(spark, tables_dir):
    assert_same(report_jobs.price_history_job(spark, tables_dir), tables_dir, report_jobs.PRICE_HISTORY_SQL)


def test_coupon_reuse_matches_sql(spark, tables_dir):
    assert_same(stock_jobs.coupon_reuse_job(spark, tables_dir), tables_dir, stock_jobs.COUPON_REUSE_SQL)


@pytest.fixture
def small_blocks(monkeypatch):
    for name in ("running_last", "running_sum"):
        function = getattr(ordering, name)
        defaults = tuple(3 if value == 1 << 20 else value for value in function.__defaults__)
        monkeypatch.setattr(function, "__defaults__", defaults)


def test_periods_span_blocks(spark, small_blocks):
    # price of each line in order of time; a price that returns starts a new period
    prices = [5, 5, 5, 5, 5, 6, 6, 5, 5, 5, 5, 7]
    rows = [(f"{i:02d}", "p", "o", 1000 + i // 2, price, 2, 1) for i, price in enumerate(prices)]
    rows += [rows[3], ("x", "q", "o", 1003, 9, 1, 0), ("y", None, "o", 1003, 9, 1, 0)]
    lines = make_df(spark, rows, "id string, product_id string, order_id string, created_at bigint, price decimal(18,2), quantity int, discount decimal(18,2)")
    found = sorted((r.product_id, r.period, int(r.price), r.valid_from, r.valid_to, r.units) for r in reports.price_history(lines.repartition(3)).collect())
    assert found == [("p", 1, 5, 1000, 1002, 10), ("p", 2, 6, 1002, 1003, 4), ("p", 3, 5, 1003, 1005, 8), ("p", 4, 7, 1005, None, 2), ("q", 1, 9, 1003, None, 1)]
