"""Stock valuation, merged catalogue entries and the synchronised analytics copy."""

import pytest

from folio.functions import ordering
from folio.operators import valuation
from folio.plans import inventory as stock_jobs
from folio.plans import maintenance as maintenance_jobs
from folio.plans.sync import warehouse_sync
from folio.session import scratch_path
from folio.sources.versions import VersionStore
from helpers import make_df
from oracle import assert_same

RECEIPTS = "id string, product_id string, created_at bigint, cost decimal(18,2), quantity int"
LINES = "id string, product_id string, order_id string, created_at bigint, price decimal(18,2), quantity int, discount decimal(18,2)"


def test_stock_valuation_matches_sql(spark, tables_dir):
    assert_same(stock_jobs.stock_valuation_job(spark, tables_dir), tables_dir, stock_jobs.STOCK_VALUATION_SQL)


@pytest.mark.parametrize("block", [2, 1 << 20])
def test_units_are_sold_in_order_of_receipt(spark, monkeypatch, block):
    for name in ("running_last", "running_sum"):
        function = getattr(ordering, name)
        monkeypatch.setattr(function, "__defaults__", tuple(block if value == 1 << 20 else value for value in function.__defaults__))
    receipts = [("r2", "p", 20, 5, 4), ("r1", "p", 10, 3, 5), ("r3", "p", 20, 6, 3), ("r4", "q", 1, 9, 2), ("r5", None, 1, 1, 1), ("r6", "q", 2, 1, 0)]
    lines = [("a", "p", "o", 1, 10, 3, 1), ("c", "p", None, 2, 20, 4, 0), ("b", "p", "gone", 2, 7, 1, 0), ("d", "p", "cancelled", 0, 99, 9, 0), ("e", None, "o", 0, 1, 1, 0)]
    found = valuation.stock_valuation(make_df(spark, receipts, RECEIPTS), make_df(spark, [*lines, lines[0]], LINES),
                                      spark.createDataFrame([("o", 1), ("cancelled", 0)], "id string, status int"))
    assert {r.receipt_id: tuple(map(int, r[2:])) for r in found.collect()} == {
        "r1": (5, 3 * 9 + 7 + 20, 54 - 15, 0, 0), "r2": (3, 60, 45, 1, 5), "r3": (0, 0, 0, 3, 18), "r4": (0, 0, 0, 2, 18)}


def test_catalogue_merge_matches_sql(spark, tables_dir):
    assert_same(maintenance_jobs.catalogue_merge_job(spark, tables_dir), tables_dir, maintenance_jobs.CATALOGUE_MERGE_SQL)


def test_sync_publishes_all_tables_together(spark, monkeypatch):
    table = lambda *rows: spark.createDataFrame(rows, "id string, name string")
    store = VersionStore(spark, scratch_path(spark, "copy"))
    store.publish("old", store.write({"names": table(("a", None), ("b", "B"), ("c", "x"), ("d", None)), "same": table(("a", "b"))}))
    export = {"names": table(("a", ""), ("b", "b"), ("d", None), ("e", "new"), ("e", "new")), "same": table(("a", "b")), "empty": table(("a", "b")).limit(0)}

    write = VersionStore.write
    monkeypatch.setattr(VersionStore, "write", lambda self, tables: write(self, tables) and 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse_sync(store, export, "night")
    monkeypatch.undo()
    assert store.current().run == "old" and store.read(store.current(), "names").count() == 4

    found = {r[0]: tuple(r[1:]) for r in warehouse_sync(store, export, "night").collect()}
    assert found == {"names": (1, 2, 1, 1), "same": (0, 0, 0, 1), "empty": (0, 0, 0, 0)}
    current = store.current()
    assert sorted(map(tuple, store.read(current, "names").collect())) == [("a", ""), ("b", "b"), ("d", None), ("e", "new")]
    assert current.parts["same"] == store.version(1).parts["same"]
    again = {r[0]: tuple(r[1:]) for r in warehouse_sync(store, export, "next night").collect()}
    assert again == {"names": (0, 0, 0, 4), "same": (0, 0, 0, 1), "empty": (0, 0, 0, 0)} and store.current() == current
