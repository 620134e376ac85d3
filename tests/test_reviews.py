import pytest

from folio.operators import reviews
from folio.plans import reviews as jobs
from oracle import assert_same

CASES = [
    (jobs.review_search_job, jobs.REVIEW_SEARCH_SQL),
    (jobs.product_review_page_job, jobs.PRODUCT_REVIEW_PAGE_SQL),
    (jobs.product_rating_page_job, jobs.PRODUCT_RATING_PAGE_SQL),
    (jobs.rating_average_job, jobs.RATING_AVERAGE_SQL),
    (jobs.rating_summary_job, jobs.RATING_SUMMARY_SQL),
    (jobs.verified_purchase_job, jobs.VERIFIED_PURCHASE_SQL),
    (jobs.review_admission_job, jobs.REVIEW_ADMISSION_SQL),
    (jobs.rating_distribution_job, jobs.RATING_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "id bigint, product_id string, rating int, published boolean")


def test_page_statistics_include_unpublished(spark):
    r = _reviews(spark, [(1, "p", 5, True), (2, "p", 1, False), (3, "p", 3, True)])
    products = spark.createDataFrame([("p",), ("q",)], "id string")
    avg = {x.product_id: x.avg_rating for x in reviews.rating_average(r, products, 2, 1).collect()}
    assert avg == {"p": 3.0, "q": 0.0}
    dist = {x.product_id: x.shares for x in reviews.rating_distribution(r, products, 2, 1).collect()}
    assert dist["p"] == {"1": 0.5, "2": 0.0, "3": 0.0, "4": 0.0, "5": 0.5}
    assert dist["q"] == {str(s): 0.0 for s in range(1, 6)}
    page = reviews.product_review_page(r, 2, 1).collect()
    assert [(x.id, x.position, x.total) for x in page] == [(1, 1, 3)]


def test_each_bound_of_a_date_range_works_alone(spark):
    r = spark.createDataFrame([(i, 100 * i, "u", "p", "t", i, "c", True) for i in range(1, 6)],
                              "id bigint, created_at bigint, user_id string, product_id string, title string, rating int, content string, published boolean")
    products = spark.createDataFrame([("p",)], "id string")
    users = spark.createDataFrame([("u", "Nam")], "id string, nickname string")
    assert [x.id for x in reviews.review_search(r, 300).orderBy("id").collect()] == [3, 4, 5]
    for bounds, ratings in (({"from_date": 300}, [3, 4, 5]), ({"to_date": 200}, [1, 2]), ({"from_date": 200, "to_date": 400}, [2, 3, 4])):
        mean = sum(ratings) / len(ratings)
        assert reviews.rating_average(r, products, **bounds).first()["avg_rating"] == mean
        assert reviews.rating_distribution(r, products, **bounds).first()["shares"]["3"] == (3 in ratings) / len(ratings)
        assert [x.id for x in reviews.product_review_page(r, **bounds).orderBy("id").collect()] == ratings
        page = reviews.rating_page(r, products, users, limit=2, **bounds).first()
        assert (page["total"], page["has_next"], [i["created_by"] for i in page["items"]]) == (len(ratings), len(ratings) > 2, ["Nam"] * 2)
