import pytest

from folio.operators import inventory
from folio.plans import inventory as jobs
from helpers import make_df
from oracle import assert_same

CASES = [
    (jobs.stock_after_sales_job, jobs.STOCK_AFTER_SALES_SQL),
    (jobs.stock_after_line_deletes_job, jobs.STOCK_AFTER_LINE_DELETES_SQL),
    (jobs.stock_after_cancels_job, jobs.STOCK_AFTER_CANCELS_SQL),
    (jobs.stock_reconciliation_job, jobs.STOCK_RECONCILIATION_SQL),
    (jobs.coupon_redemptions_job, jobs.COUPON_REDEMPTIONS_SQL),
    (jobs.coupon_refresh_job, jobs.COUPON_REFRESH_SQL),
    (jobs.order_total_audit_job, jobs.ORDER_TOTAL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_restock_raises_stock_and_rejects_unknown(spark):
    products = make_df(spark, [("a", 5, 100), ("b", 0, 50)], "id string, quantity int, price decimal(18,2)")
    reqs = make_df(spark, [("r1", "a", 10, 3), ("r2", "a", 12, 2), ("r3", "zz", 1, 1)],
                   "id string, product_id string, buy_price decimal(18,2), quantity int")
    out = inventory.restock(products, reqs, 99)
    summary = {r.product_id: (r.quantity_before, r.quantity_after) for r in out["summary"].collect()}
    assert summary == {"a": (5, 10), "b": (0, 0)}
    assert [r.id for r in out["rejects"].collect()] == ["r3"]
    receipts = {r.id: (float(r.total), r.content) for r in out["receipts"].collect()}
    assert receipts["r1"] == (30.0, "Nhap hang luc: 99")
