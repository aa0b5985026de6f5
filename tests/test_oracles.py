"""Every job with expected-result SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from adlens.plans import jobs
from adlens.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root()), scale)
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder, ORACLE_SQL[name])
    assert_same_rows([tuple(r) for r in got.collect()], expected)
