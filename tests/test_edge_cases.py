"""Hand-built portfolios for the rules that look like mistakes but decide the answers:
populations of the loss ratio, zero-filled customers, rank ties, tiles, months without
claims, year-to-date resets, lapse bands and running totals, segment percentiles."""

import datetime as dt

import pytest

from carteira import schemas
from carteira.plans import kpis, portfolio, quality, stages

D = dt.date


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.SCHEMAS[table])


def policy(pid, cid, line="Auto", premium=1000.0, status="Ativa", start=D(2020, 1, 1), end=None):
    return (pid, cid, line, premium, 50000.0, start, status, end)


def claim(cid, pid, paid=100.0, status="Pago", when=D(2021, 1, 10)):
    return (cid, pid, "Colisão", 1000.0, when, status, 5, paid, dt.datetime(2021, 2, 1))


def payment(mid, pid, due, status="Pago"):
    return (mid, pid, 100.0, due, status, dt.datetime.combine(due, dt.time()))


def holder(cid, state="SP", segment="PF", score=5):
    return (cid, f"Holder {cid}", state, segment, D(2019, 1, 1), score)


def test_loss_ratio_populations(spark):
    policies = frame(spark, "policies", [
        policy(1, 1, "Auto", 1000.0, "Ativa"),
        policy(2, 1, "Auto", 500.0, "Cancelada"),
        policy(3, 2, "Vida", 0.0, "Ativa"),
        policy(4, 2, "Residencial", 800.0, "Ativa"),
        policy(5, 3, "Saúde", 900.0, "Vencida"),
        policy(6, 3, "Auto", 100.0, "ATIVA"),
    ])
    claims = frame(spark, "claims", [
        claim(1, 2, 250.0),  # paid claim on a cancelled policy counts
        claim(2, 1, 50.0, status="Negado"),
        claim(3, 5, 70.0),  # line without active policy: no row
        claim(4, 99, 1000.0),  # unknown policy: dropped
    ])
    rows = {r.line: r for r in kpis.loss_ratio_by_line(policies, claims).collect()}
    assert set(rows) == {"Auto", "Vida", "Residencial"}
    assert rows["Auto"].policy_count == 1 and rows["Auto"].claim_count == 1
    assert rows["Auto"].loss_ratio_pct == 25.0
    assert rows["Residencial"].claim_count == 0 and rows["Residencial"].total_paid == 0.0
    assert rows["Residencial"].loss_ratio_pct == 0.0
    assert rows["Vida"].loss_ratio_pct is None
    order = [r.line for r in kpis.loss_ratio_by_line(policies, claims).collect()]
    assert order == ["Auto", "Residencial", "Vida"]
    missing = portfolio.lines_without_active_premium(policies, claims).collect()
    assert [(r.line, r.claim_count, r.total_paid) for r in missing] == [("Saúde", 1, 70.0)]


def test_customer_without_policy_and_separate_counts(spark):
    holders = frame(spark, "policyholders", [holder(1), holder(2)])
    policies = frame(spark, "policies", [policy(10, 1)])
    claims = frame(spark, "claims", [claim(1, 10), claim(2, 10, status="Negado", paid=0.0)])
    payments = frame(spark, "premium_payments", [
        payment(1, 10, D(2021, 1, 1), "Inadimplente"),
        payment(2, 10, D(2021, 2, 1), "Atrasado"),
        payment(3, 10, D(2021, 3, 1)),
    ])
    prof = {r.customer_id: r for r in stages.customer_risk_profile(holders, policies, claims, payments).collect()}
    assert (prof[1].claim_count, prof[1].total_payments, prof[1].defaulted_payments) == (2, 3, 1)
    assert prof[1].default_rate_pct == 33.33
    assert (prof[2].claim_count, prof[2].total_paid, prof[2].default_rate_pct) == (0, 0.0, None)
    ltv = kpis.customer_ltv(holders, policies, limit=None).collect()
    assert [r.customer_id for r in ltv] == [1]


def test_rank_ties_and_quartiles(spark):
    holders = frame(spark, "policyholders", [
        holder(1, score=10), holder(2, score=10), holder(3, score=9),
        holder(4, score=5), holder(5, score=None), holder(6, score=1),
    ])
    empty_policies = frame(spark, "policies", [])
    empty_claims = frame(spark, "claims", [])
    empty_payments = frame(spark, "premium_payments", [])
    ranked = kpis.customer_risk_ranking(holders, empty_policies, empty_claims, empty_payments, limit=None).collect()
    assert [(r.customer_id, r.risk_rank) for r in ranked] == [(1, 1), (2, 1), (3, 3), (4, 4), (6, 5), (5, 6)]
    assert [r.risk_quartile for r in ranked] == [1, 1, 2, 2, 3, 4]
    top = kpis.customer_risk_ranking(holders, empty_policies, empty_claims, empty_payments, limit=2).collect()
    assert [r.customer_id for r in top] == [1, 2]


def test_monthly_gaps_and_year_reset(spark):
    rows = []
    n = 0
    for month, count in [(D(2020, 12, 1), 3), (D(2021, 1, 1), 1), (D(2021, 2, 1), 2), (D(2021, 4, 1), 4)]:
        for _ in range(count):
            n += 1
            rows.append(claim(n, 1, 10.0, when=month.replace(day=15)))
    trend = kpis.monthly_claims_trend(frame(spark, "claims", rows)).collect()
    april = trend[-1]
    assert april.month == D(2021, 4, 1)
    assert (april.prev_claim_count, april.count_change, april.moving_avg_3m) == (2, 2, 2.33)
    assert trend[1].ytd_paid == 10.0  # January restarts the year
    assert trend[1].prev_claim_count == 3  # the lag does not restart
    assert trend[0].prev_claim_count is None


def test_report_keeps_twelve_newest_months_with_their_lag(spark):
    rows = [claim(i + 1, 1, 1.0, when=D(2020 + (i // 12), i % 12 + 1, 5)) for i in range(13)]
    report = kpis.monthly_claims_report(frame(spark, "claims", rows)).collect()
    assert len(report) == 12
    assert report[0].month == "2021-01" and report[-1].month == "2020-02"
    assert report[-1].prev_claim_count == 1


def test_lapse_bands_and_running_totals(spark):
    as_of = D(2022, 1, 1)
    ages = {1: 60, 2: 61, 3: 90, 4: 91, 5: 180, 6: 181}
    policies = frame(spark, "policies", [policy(pid, 1, "Auto", 100.0) for pid in ages]
                     + [policy(7, 1, "Auto", 100.0), policy(8, 1, "Auto", 100.0), policy(9, 1, "Vida", 5.0)])
    pays = [payment(pid, pid, as_of - dt.timedelta(days=age)) for pid, age in ages.items()]
    pays.append(payment(20, 7, D(2022, 6, 1), "Inadimplente"))  # due in the future
    pays.append(payment(21, 9, as_of - dt.timedelta(days=181), "Inadimplente"))
    payments = frame(spark, "premium_payments", pays)
    out = kpis.lapse_risk(policies, payments, as_of).collect()
    assert [(r.policy_id, r.lapse_risk) for r in out] == [
        (6, "Crítico"), (9, "Crítico"), (5, "Alto"), (4, "Alto"), (3, "Moderado"), (2, "Moderado")
    ]
    running = {r.policy_id: r.cumulative_premium_at_risk for r in out}
    assert running == {6: 100.0, 5: 200.0, 4: 300.0, 3: 400.0, 2: 500.0, 9: 5.0}
    assert {r.policy_id: r.defaulted_payments for r in out}[9] == 1
    report = kpis.lapse_risk_report(policies, payments, as_of).collect()
    assert [r.policy_id for r in report] == [6, 9, 5, 4, 3, 2]
    aged = {r.policy_id: r for r in stages.policy_payment_age(policies, payments, as_of).collect()}
    assert aged[8].days_since_payment is None and aged[7].days_since_payment < 0


def test_equal_age_policies_get_different_running_totals(spark):
    as_of = D(2022, 1, 1)
    policies = frame(spark, "policies", [policy(2, 1, "Auto", 10.0), policy(1, 1, "Auto", 20.0)])
    payments = frame(spark, "premium_payments", [payment(1, 1, D(2021, 1, 1)), payment(2, 2, D(2021, 1, 1))])
    out = kpis.lapse_risk(policies, payments, as_of).collect()
    assert [(r.policy_id, r.cumulative_premium_at_risk) for r in out] == [(1, 20.0), (2, 30.0)]


def test_lone_segment_has_zero_percentile_and_deviation(spark):
    holders = frame(spark, "policyholders", [holder(1, segment="PJ"), holder(2), holder(3)])
    policies = frame(spark, "policies", [
        policy(1, 1, premium=700.0), policy(2, 2, premium=100.0, status="Vencida"), policy(3, 3, premium=300.0),
        policy(4, 3, premium=50.0, status="Cancelada"),
    ])
    out = {r.customer_id: r for r in kpis.customer_ltv(holders, policies, limit=None).collect()}
    assert (out[1].segment_percentile, out[1].deviation) == (0.0, 0.0)
    assert out[3].ltv == 300.0 and out[3].segment_percentile == 100.0 and out[2].segment_percentile == 0.0
    assert out[2].segment_avg_ltv == 200.0 and out[2].deviation == -100.0


def test_leap_day_policy_term(spark):
    policies = frame(spark, "policies", [
        policy(1, 1, start=D(2020, 2, 29), end=D(2021, 2, 28)),
        policy(2, 1, start=D(2020, 3, 1), end=D(2021, 3, 2)),
        policy(3, 1, start=D(2020, 3, 1), end=None),
    ])
    bad = {r.policy_id: r.expected_end_date for r in quality.policy_term_check(policies).collect()}
    assert bad == {2: D(2021, 3, 1), 3: D(2021, 3, 1)}


@pytest.mark.parametrize("as_of", [D(2021, 6, 1)])
def test_expired_active_policies(spark, as_of):
    policies = frame(spark, "policies", [
        policy(1, 1, end=D(2021, 1, 1)), policy(2, 1, end=D(2022, 1, 1)), policy(3, 1, status="Vencida", end=D(2021, 1, 1)),
    ])
    out = portfolio.expired_active_policies(policies, as_of).collect()
    assert [(r.policy_id, r.days_past_end) for r in out] == [(1, 151)]
