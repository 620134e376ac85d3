import json

import pytest
from folio.plans import quality as jobs
from oracle import assert_same

CASES = [
    (jobs.check_references_job, jobs.CHECK_REFERENCES_SQL),
    (jobs.permitted_changes_job, jobs.PERMITTED_CHANGES_SQL),
    (jobs.check_constraints_job, jobs.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)
