import pytest
from pyspark.sql import functions as F

from folio.functions.text import fold_python
from folio.operators import search
from folio.plans import search as jobs
from oracle import assert_same

CASES = [
    (jobs.title_search_job, jobs.TITLE_SEARCH_SQL),
    (jobs.optional_range_filter_job, jobs.OPTIONAL_RANGE_FILTER_SQL),
    (jobs.product_sort_job, jobs.PRODUCT_SORT_SQL),
    (jobs.paginate_job, jobs.PAGINATE_SQL),
    (jobs.page_metadata_job, jobs.PAGE_METADATA_SQL),
    (jobs.product_search_job, jobs.PRODUCT_SEARCH_SQL),
    (jobs.product_search_corrected_job, jobs.PRODUCT_SEARCH_CORRECTED_SQL),
    (jobs.order_search_job, jobs.ORDER_SEARCH_SQL),
    (jobs.coupon_search_job, jobs.COUPON_SEARCH_SQL),
    (jobs.lookup_by_key_job, jobs.LOOKUP_BY_KEY_SQL),
    (jobs.lookup_by_name_job, jobs.LOOKUP_BY_NAME_SQL),
    (jobs.children_of_job, jobs.CHILDREN_OF_SQL),
    (jobs.user_profiles_job, jobs.USER_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_fold_reads_vietnamese_letters():
    assert fold_python("Đường Tuổi TRẺ") == "duong tuoi tre"


def test_title_search_ignores_case_and_accents(spark):
    products = spark.createDataFrame(
        [("1", "Tuổi Trẻ Đáng Giá"), ("2", "tuoi tre"), ("3", "TUỔI  TRẺ"), ("4", "Người lớn"),
         ("5", None)], "id string, title string")
    for q in ("tuoi tre", "TUỔI TRẺ", "Tuổi Trẻ"):
        assert sorted(r.id for r in search.title_search(products, q).collect()) == ["1", "2"]
    assert sorted(r.id for r in search.title_search(products, "tu_i%tr").collect()) == ["1", "2", "3"]
    assert search.title_search(products, "").count() == 5


def test_range_filter_off_when_lower_bound_zero(spark):
    df = spark.range(5).withColumn("price", F.col("id") * 10)
    assert search.optional_range_filter(df, "price", 0, 1).count() == 5
    assert search.optional_range_filter(df, "price", 10, 30).count() == 3
    assert search.optional_range_filter(df, "price", None, 10, mode="corrected").count() == 2


def test_pages_partition_the_result(spark):
    from folio.functions.ordering import paginate
    df = spark.range(0, 53)
    seen = []
    for page in range(1, 5):
        seen += [r.id for r in paginate(df, [F.col("id")], 20, page).collect()]
    assert sorted(seen) == list(range(53))
    assert paginate(df, [F.col("id")], 0, 1).count() == 0
    assert [r.position for r in paginate(df, [F.col("id")], -5, 0).collect()][:2] == [1, 2]


def test_range_search_without_upper_bound(spark, tables_dir):
    from folio.operators.search import order_search
    from folio.sources.tables import read_table
    orders = read_table(spark, tables_dir, "shop_orders")
    page = order_search(orders, from_date=1640995200).first()
    assert page["total"] == orders.where("created_at >= 1640995200").count()


def test_positions_with_carried_columns(spark):
    """Rows wide and many enough that two separate sorts would cut partitions differently."""
    from pyspark.sql import functions as F
    from folio.functions.ordering import with_position
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.hex("id"), 4).alias("title"))
    numbered = with_position(rows, [F.col("key"), F.col("id")]).agg(
        F.count("title").alias("n"), F.countDistinct("position").alias("different"), F.max("position").alias("last")).first()
    assert tuple(numbered) == (3_000_000, 3_000_000, 3_000_000)
