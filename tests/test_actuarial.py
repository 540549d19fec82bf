"""Earned premium, claims reserve and expected claims against figures worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from carteira import schemas
from carteira.plans import actuarial

D = dt.date


def test_earned_premium(spark):
    rows = [
        # a plain year, a leap-day start, one cancelled after 10 days, one never in force
        (1, 1, "Auto", 365.0, 1.0, D(2021, 1, 1), "Ativa", D(2022, 1, 1)),
        (2, 1, "Vida", 365.0, 1.0, D(2020, 2, 29), "Vencida", None),
        (3, 1, "Auto", 730.0, 1.0, D(2021, 1, 27), "Cancelada", D(2021, 2, 6)),
        (4, 1, None, None, 1.0, D(2021, 3, 1), "Ativa", D(2021, 3, 2)),
        (5, 1, "Auto", 100.0, 1.0, D(2021, 3, 1), "Ativa", D(2021, 3, 1)),
    ]
    found = {(r.month, r.line): (r.policies_in_force, r.earned_premium)
             for r in actuarial.earned_premium_by_month(spark.createDataFrame(rows, schemas.POLICIES)).collect()}
    assert found[D(2021, 1, 1), "Auto"] == (2, pytest.approx(31 + 5 * 2))
    assert found[D(2021, 2, 1), "Auto"] == (2, pytest.approx(28 + 5 * 2))
    assert found[D(2021, 3, 1), "Auto"] == (1, pytest.approx(31))
    assert found[D(2021, 3, 1), None] == (1, None)
    assert found[D(2020, 2, 1), "Vida"] == (1, pytest.approx(1))
    assert found[D(2021, 2, 1), "Vida"] == (1, pytest.approx(27))
    assert sum(v[1] for k, v in found.items() if k[1] == "Vida") == pytest.approx(365)


def test_claims_reserve(spark):
    def claim(i, occurred, reported, amount):
        return (i, 1, "Colisão", amount, D(occurred, 6, 1), "Pago", 1, 0.0, dt.datetime(reported, 7, 1))

    rows = [claim(1, 2020, 2020, 100.0), claim(1, 2020, 2020, 100.0), claim(2, 2020, 2021, 50.0), claim(3, 2020, 2022, 30.0),
            claim(4, 2021, 2021, 200.0), claim(5, 2021, 2022, 40.0), claim(6, 2022, 2022, 10.0), claim(7, 2022, 2023, 999.0),
            claim(8, 2022, 2022, None)]
    found = actuarial.claims_reserve_by_loss_year(spark.createDataFrame(rows, schemas.CLAIMS), 2022).collect()
    # F(0) = (150 + 240) / (100 + 200) = 1.3, F(1) = 180 / 150 = 1.2
    assert [tuple(r) for r in found] == [(2020, 3, 180.0, 180.0, 0.0), (2021, 2, 240.0, 288.0, 48.0), (2022, 2, 10.0, 15.6, 5.6)]


def test_expected_claims(spark):
    holders = [(i, "x", "SP", s, None, r) for i, (s, r) in enumerate([("PF", 1), ("PF", 2), ("PJ", 1), ("PJ", 2), (None, 1), ("PF", None), ("PF", 1)])]
    policies = [(10 * i + j, i, "Auto", 1.0, 1.0, D(2021, 1, 1), "Ativa", None) for i in range(6) for j in range(i + 1)]
    counts = {0: 1, 1: 3, 2: 6, 3: 20, 4: 5}
    claims = [(100 * i + n, 10 * i, "c", 1.0, D(2021, 1, 1), "Pago", 1, 1.0, dt.datetime(2021, 1, 1)) for i, k in counts.items() for n in range(k)]
    found = {r.customer_id: r for r in actuarial.expected_claims_by_customer(
        spark.createDataFrame(holders, schemas.POLICYHOLDERS), spark.createDataFrame(policies, schemas.POLICIES),
        spark.createDataFrame(claims, schemas.CLAIMS)).collect()}
    assert set(found) == {0, 1, 2, 3}
    expected = {i: r.expected_claims for i, r in found.items()}
    # the most likely coefficients balance claims per segment and over the scores
    assert expected[0] + expected[1] == pytest.approx(4) and expected[2] + expected[3] == pytest.approx(26)
    assert expected[0] + 2 * expected[1] + expected[2] + 2 * expected[3] == pytest.approx(1 + 6 + 6 + 40)
    assert math.log(expected[1] / 2 / expected[0]) == pytest.approx(math.log(expected[3] / 4 / (expected[2] / 3)))


def test_loss_quantiles_of_few_claims_are_sums_that_can_occur(spark):
    paid = [(1, 10, "2020-05-01", "Pago", 1797.33), (1, 10, "2020-05-01", "Pago", 1797.33), (2, 20, "2023-05-01", "Negado", 5.0), (3, 10, "2019-12-31", "Pago", 5.0), (4, 99, "2021-01-01", "Pago", 5.0)]
    at = dt.datetime(2023, 1, 1)
    claims = spark.createDataFrame([(c, p, None, 1.0, dt.date.fromisoformat(d), s, 1, a, at) for c, p, d, s, a in paid], schemas.CLAIMS)
    start = dt.date(2020, 1, 1)
    policies = spark.createDataFrame([(p, 1, "Auto", 1.0, 1.0, start, "Ativa", None) for p in (10, 20)], schemas.POLICIES)
    found = actuarial.annual_loss_quantiles_by_line(claims, policies).collect()
    # one claim in four years: no claim in 78 % of years, up to one in 97 %, up to two in 99.8 %
    assert [tuple(r) for r in found] == [("Auto", 1, 1797.33 / 4, 1797.33, 2 * 1797.33)]


def test_both_ways_to_loss_quantiles_agree():
    random = np.random.default_rng(1)
    cents = np.unique(random.integers(10_000, 2_000_000, 300))
    a_year = np.full(len(cents), 0.4)
    width = 200.0  # of a cell, in cents
    drawn = actuarial.drawn_quantiles(cents, a_year, (0.95, 0.995))
    summed = actuarial.summed_quantiles(np.round(cents / width).astype(int), a_year, width / 100, (0.95, 0.995))
    assert np.allclose(drawn, summed, rtol=0.005)
