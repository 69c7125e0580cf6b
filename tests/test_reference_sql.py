"""Every report with a reference query returns the same rows as that query."""

import pytest

from mailflow import jobs
from mailflow.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, folder):
    from tests.conftest import table_dir
    root = table_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), SQL[name])
