import pytest

from folio.operators import documents
from folio.plans import documents as jobs
from oracle import assert_same

CASES = [
    (jobs.product_thumbnail_job, jobs.PRODUCT_THUMBNAIL_SQL),
    (jobs.receipt_documents_job, jobs.RECEIPT_DOCUMENTS_SQL),
    (jobs.order_summaries_job, jobs.ORDER_SUMMARIES_SQL),
    (jobs.product_documents_job, jobs.PRODUCT_DOCUMENTS_SQL),
    (jobs.order_documents_export_job, jobs.ORDER_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_documents_match_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_export_keeps_null_fields(spark, tables_dir):
    import json
    df = jobs.order_documents_export_job(spark, tables_dir)
    path = df.inputFiles()[0]
    first = json.loads(open(path.replace("file://", "")).readline())
    assert "promo" in first and "address" in first


def test_thumbnail_takes_smallest_image_id(spark):
    products = spark.createDataFrame([("p1",), ("p2",)], "id string")
    images = spark.createDataFrame([("b", "u-b", "p1"), ("a", "u-a", "p1"), ("c", "u-c", None)],
                                   "id string, image_url string, product_id string")
    out = {r.product_id: r.thumbnail for r in documents.product_thumbnail(products, images).collect()}
    assert out == {"p1": "u-a", "p2": documents.DEFAULT_COVER}
