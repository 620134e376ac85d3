import json

import pytest
from folio.plans import maintenance as jobs
from oracle import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.normalize_users_job, jobs.NORMALIZE_USERS_SQL),
                                     (jobs.delete_cascade_job, jobs.DELETE_CASCADE_SQL)])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)
