"""Stock streams: movements in any order of arrival, restarts, and merged changes."""

import pytest

from folio.schemas import SCHEMAS
from folio.streaming.common import RunningState


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds a file of made-up rows to a stream's folder."""
    for name, table in (("receipts", "product_cost"), ("lines", "order_details"), ("cancels", "shop_orders"), ("deleted", "order_details")):
        spark.createDataFrame([], SCHEMAS[table]).coalesce(1).write.parquet(str(tmp_path / name))

    def add(name, table, *rows):
        fields = SCHEMAS[table].fields
        values = [tuple(row.get(f.name) for f in fields) for row in rows]
        spark.createDataFrame(values, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    return add


@pytest.mark.parametrize("added", [None, ["n"]])
def test_state_is_merged_while_the_stream_goes_on(spark, tmp_path, added):
    state = RunningState(spark, str(tmp_path / "state"), ["k"], added, merge_every=3)
    want = {}
    for batch in range(8):
        for _ in range(2 if batch in (2, 6) else 1):  # two batches run again after a failure
            state.write(spark.createDataFrame([(k, batch) for k in ("a", f"b{batch % 2}")], "k string, n long"), batch)
        for k in ("a", f"b{batch % 2}"):
            want[k] = want.get(k, 0) + batch if added else batch
        assert {r.k: r.n for r in state.read().collect()} == want
    files = {f.split("/state/")[1].rsplit("/", 1)[0] for f in state.read().inputFiles()}
    assert files == {"merged/5", "changes/6", "changes/7"}
