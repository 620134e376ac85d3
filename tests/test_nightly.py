"""The nightly order run and the versions it publishes. All requests are made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from folio.plans import nightly
from folio.schemas import SCHEMAS
from folio.sources.versions import VersionStore

REPORT = ["product_id", "stock_before", "orders", "units_sold", "revenue", "stock_after"]


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns or df.columns) for r in df.collect())


class Shop:
    """Small tables, whose request log can grow."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.seq = 0
        for name, schema in SCHEMAS.items():
            spark.createDataFrame([], schema).write.parquet(f"{self.folder}/{name}.parquet")
        self.put("products", [{"id": p, "created_at": 1, "title": p, "price": price, "quantity": 10, "discount": 1, "author_id": "a", "publisher_id": "b", "category_id": "c"} for p, price in (("ink", 5), ("pen", 7), ("map", 9))])
        self.put("address", [{"id": "home", "created_at": 1, "user_id": "u1", "default": True, "city": "", "state": "", "district": ""}])
        self.put("coupons", [{"id": "k", "created_at": 1, "code": "TEN", "value": 1, "max_value": 100, "amount": 3, "start_date": 0, "end_date": 9, "is_enable": True}])
        self.put("shop_orders", [{"id": "old", "created_at": 1, "status": 1, "subtotal": 1, "item_discount": 0, "tax": 0, "shipping": 0, "total": 1, "grand_total": 1, "user_id": "u1", "address_id": "home"}])

    def put(self, name, values):
        columns = ", ".join(f"{f.name if f.name != 'default' else '`default`'} {f.dataType.simpleString()}" for f in SCHEMAS[name])
        texts = self.spark.createDataFrame([(json.dumps(v),) for v in values], "value string")
        texts.select(F.from_json("value", columns).alias("r")).select("r.*").write.mode("append").parquet(f"{self.folder}/{name}.parquet")

    def ask(self, *requests):
        for user, action, body in requests:
            self.seq += 1
            self.put("shop_events", [{"seq": self.seq, "ts": "2021-05-01T00:00:00Z", "user_id": user, "action": action, "body": json.dumps(body)}] * 2)


def test_two_runs_cannot_publish_the_same_version(spark, tmp_path, monkeypatch):
    store = VersionStore(spark, str(tmp_path / "store"))
    written = store.write({"t": spark.range(3)})
    monkeypatch.setattr(store, "versions", list)  # both saw an empty store
    assert store.publish("a", written).number == 1
    with pytest.raises(RuntimeError, match="another run"):
        store.publish("b", written)
    monkeypatch.undo()
    assert store.current().run == "a"
    with pytest.raises(ValueError, match="different columns"):
        store.publish("c", written, store.write({"t": spark.range(3).selectExpr("cast(id as string) id")}))
