"""Every job with reference SQL returns exactly what the SQL states, on several ledgers."""

from __future__ import annotations

import os

import pytest

from compare import compare_with_sql
from utxoscope.plans import jobs
from utxoscope.plans.reference import reference_sql, reference_sql_names

NAMES = reference_sql_names()


def test_every_reference_has_a_job():
    missing = [n for n in NAMES if not callable(getattr(jobs, n, None))]
    assert not missing, missing


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    compare_with_sql(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows next to the test data")
    compare_with_sql(getattr(jobs, name)(spark, odd), reference_sql(name), odd)
