"""Each job that has reference SQL, against DuckDB running that SQL over the same tables:
sf0.01, and the odd tables (nulls, label variants, repeated deliveries, unknown keys).

A reference statement that ends with a top-level ORDER BY makes the order part of the
answer; its sort keys are total, so rows are compared in order.
"""

import re

import pytest

from carteira import jobs
from carteira.plans.reference import reference_names, reference_sql
from compare import assert_matches_reference

NAMES = [n for n in reference_names() if hasattr(jobs, n)]


def is_ordered(name: str) -> bool:
    return re.search(r"(?m)^ORDER BY", reference_sql(name)) is not None


def test_every_reference_has_a_job():
    assert set(reference_names()) <= {n for n in dir(jobs) if not n.startswith("_")}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_reference(df, sf001, name, ordered=is_ordered(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_reference(df, odd_dir, name, ordered=is_ordered(name))
