import pytest
from pyspark.sql import functions as F

from folio.operators import reports
from folio.plans import reports as jobs
from helpers import make_df
from oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (jobs.best_sellers_job, jobs.BEST_SELLERS_SQL),
    (jobs.best_revenue_job, jobs.BEST_REVENUE_SQL),
    (jobs.true_revenue_ranking_job, jobs.TRUE_REVENUE_RANKING_SQL),
    (jobs.profit_report_job, jobs.PROFIT_REPORT_SQL),
    (jobs.true_profit_ranking_job, jobs.TRUE_PROFIT_RANKING_SQL),
    (jobs.intake_statistics_job, jobs.INTAKE_STATISTICS_SQL),
    (jobs.daily_sales_job, jobs.DAILY_SALES_SQL),
    (jobs.stock_flow_by_month_job, jobs.STOCK_FLOW_BY_MONTH_SQL),
])
def test_report_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_profit_by_month_matches_sql(spark, tables_dir):
    # Sums of doubles depend on their order in the last digits, so amounts are compared to the cent.
    assert_same(jobs.profit_by_month_job(spark, tables_dir), tables_dir, jobs.PROFIT_BY_MONTH_SQL, places=2)


def _lines(spark, rows):
    return make_df(spark,
        rows, "id string, created_at bigint, product_id string, order_id string, price decimal(18,2), "
              "quantity int, discount decimal(18,2)")


def _products(spark, ids):
    return make_df(spark, [(i, f"T{i}", 10) for i in ids],
                                 "id string, title string, price decimal(18,2)")


def test_best_sellers_pads_without_repeats(spark):
    lines = _lines(spark, [("l1", 1, "a", "o", 5, 3, 0), ("l1", 1, "a", "o", 5, 3, 0),
                           ("l2", 1, "b", "o", 5, 1, 0), ("l3", 1, None, "o", 5, 9, 0)])
    out = reports.best_sellers(lines, _products(spark, ["a", "b", "c", "d", "e"]), k=4).collect()
    assert [r.rank for r in out] == [1, 2, 3, 4] or sorted(r.rank for r in out) == [1, 2, 3, 4]
    by_rank = {r.rank: r for r in out}
    assert (by_rank[1].product_id, by_rank[1].units) == ("a", 3)
    assert (by_rank[2].product_id, by_rank[2].units) == ("b", 1)
    pads = {by_rank[3].product_id, by_rank[4].product_id}
    assert len(pads) == 2 and pads <= {"c", "d", "e"}
    assert by_rank[3].units == 0 and by_rank[4].units == 0


def test_revenue_is_product_of_sums(spark):
    # Two lines of one product at price 10: reference revenue is (1+1) × (10+10) = 40.
    lines = _lines(spark, [("l1", 1, "a", "o", 10, 1, 0), ("l2", 1, "a", "o", 10, 1, 0)])
    ref = reports.best_revenue(lines, _products(spark, ["a"]), k=1).collect()[0]
    fixed = reports.true_revenue_ranking(lines, _products(spark, ["a"]), k=1).collect()[0]
    assert float(ref.revenue) == 40.0 and float(fixed.revenue) == 20.0


def test_profit_scales_by_receipt_count(spark):
    lines = _lines(spark, [("l1", 5, "a", "o", 10, 2, 1)])
    costs = make_df(spark, [("c1", 0, 4, 1, 4, "a"), ("c2", 0, 6, 1, 6, "a")],
                                  "id string, created_at bigint, cost decimal(18,2), quantity int, "
                                  "total decimal(18,2), product_id string")
    r = reports.profit_report(lines, costs, _products(spark, ["a"]), 0, 10, 10).collect()[0]
    # m = 2 receipts: net = 2 × 9 = 18, units = 2 × 2 = 4, avg cost 5.
    assert float(r.net) == 18 and r.units == 4 and r.avg_cost == 5.0
    assert float(r.total_revenue) == 72 and r.total_profit == (18 - 5) * 4


def test_positions_are_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", (F.col("id") * 7919) % 1000)
    from folio.functions.ordering import with_position
    out = with_position(df, [F.col("v"), F.col("id")]).collect()
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 1001))
    assert [r.v for r in ordered] == sorted(r.v for r in out)


def test_approx_best_sellers_matches_exact(spark, tables_dir):
    exact = {r.product_id: r.units for r in jobs.best_sellers_job(spark, tables_dir).collect()}
    approx = {r.product_id: r.units for r in jobs.approx_best_sellers_job(spark, tables_dir).collect()}
    assert approx == exact


def test_running_count_matches_window(spark):
    from pyspark.sql import Window
    from folio.functions.ordering import running_count
    df = spark.range(0, 3000).select((F.col("id") % 3).cast("string").alias("k"), (F.col("id") * 7).alias("seq"),
                                     ((F.col("id") * 13) % 5 == 0).alias("f"))
    got = {(r.k, r.seq): r.n for r in running_count(df, "k", "seq", F.col("f"), "n", block=100).collect()}
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.k, r.seq): r.n for r in df.withColumn(
        "n", F.coalesce(F.sum(F.col("f").cast("int")).over(w), F.lit(0))).collect()}
    assert got == want


def test_running_last_matches_window(spark):
    from pyspark.sql import Window
    from folio.functions.ordering import running_last
    df = spark.range(0, 2000).select((F.col("id") % 3).cast("string").alias("k"), (F.col("id") * 7).alias("seq"),
                                     F.when((F.col("id") * 13) % 11 == 0, F.col("id").cast("string")).alias("v"))
    got = {(r.k, r.seq): r.last for r in running_last(df, "k", "seq", F.col("v"), "last", block=50).collect()}
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.seq): r.last for r in df.withColumn("last", F.last("v", ignorenulls=True).over(w)).collect()}
    assert got == want


def test_approx_best_sellers_falls_back_when_repeats_hide_a_product(spark):
    # Product "a" is delivered many times over (repeats of one line), so its raw sum
    # pushes the real best seller "b" out of a one-product candidate list.
    rows = [("l1", 1, "a", "o", 1, 5, 0)] * 10 + [("l2", 1, "b", "o", 1, 20, 0), ("l3", 1, "c", "o", 1, 1, 0)]
    lines = _lines(spark, rows)
    out = reports.approx_best_sellers(lines, _products(spark, ["a", "b", "c"]), k=1, candidates_factor=1)
    assert [(r.product_id, r.units) for r in out.collect()] == [("b", 20)]
