"""Every job with reference SQL returns the same rows as that SQL, on two table folders."""

import pytest

from clickweave.plans import reference_sql as refsql
from tests.helpers import assert_same_rows, duckdb_result

FOLDERS = ["sf0.001", "odd"]


def _jobs():
    from clickweave.plans import catalog

    return catalog.JOBS


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", refsql.reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    job = _jobs()[name]
    expected = duckdb_result(root, refsql.reference_sql(name))
    assert_same_rows(job(spark, root), expected, tol=1e-9)
