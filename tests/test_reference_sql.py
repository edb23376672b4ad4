"""Each job with reference SQL returns exactly what the SQL returns, at sf0.01 and on the odd tables."""

import pytest

from startide.plans import sql
from startide.plans import trend_jobs
from tests.compare import duck, same_rows
from tests.conftest import data_dir

JOBS = {name: getattr(trend_jobs, name) for name in dir(trend_jobs) if name in sql.names()}


def _more_jobs():
    from startide.plans import archive_jobs, enrich_jobs, ingest_jobs, model_jobs, report_jobs
    for mod in (archive_jobs, enrich_jobs, ingest_jobs, model_jobs, report_jobs):
        for name in sql.names():
            if hasattr(mod, name):
                JOBS[name] = getattr(mod, name)


_more_jobs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = JOBS[name](spark, tables).toPandas()
    want = duck(tables).sql(sql.load(name)).df()
    problem = same_rows(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"
