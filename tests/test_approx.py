"""Approximate counts and quantiles stay within their stated error of the exact values."""

import pytest
from pyspark.sql import functions as F

from carteira import jobs
from carteira.functions import columns as C
from carteira.plans import approx, kpis, stages
from carteira.sources.tables import read_portfolio


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_policies_by_line_within_5_percent(spark, folder):
    p = read_portfolio(spark, folder)
    exact = {r.line: r.policy_count for r in stages.premiums_by_line(p.policies).collect()}
    approx = {r.line: r.approx_policy_count for r in jobs.approx_distinct_policies_by_line(spark, folder).collect()}
    assert set(approx) == set(exact)
    for line, n in exact.items():
        assert abs(approx[line] - n) <= 0.05 * n


def test_billed_policies_by_month_within_5_percent(spark, folder):
    p = read_portfolio(spark, folder)
    exact = {
        r.month: r.n
        for r in p.premium_payments.groupBy(F.trunc("due_date", "month").alias("month"))
        .agg(F.count_distinct("policy_id").alias("n"))
        .collect()
    }
    approx = {r.month: r.approx_policies for r in jobs.approx_billed_policies_by_month(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def _within_rank(values, reported, q):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == reported]
    assert positions, f"{reported} is not a value of the group"
    return any(abs(pos - q * n) <= max(0.01 * n, 1) for pos in positions)


def test_ltv_quantiles_rank_error(spark, folder):
    p = read_portfolio(spark, folder)
    revenue = kpis.customer_revenue(p.policyholders, p.policies).where("revenue is not null")
    groups = {}
    for r in revenue.select("segment", C.amount("revenue").alias("v")).collect():
        groups.setdefault(r.segment, []).append(r.v)
    out = jobs.approx_ltv_quantiles_by_segment(spark, folder).collect()
    assert {r.segment for r in out} == set(groups)
    for r in out:
        assert r.customers == len(groups[r.segment])
        for q, v in ((0.5, r.ltv_p50), (0.9, r.ltv_p90), (0.99, r.ltv_p99)):
            assert _within_rank(groups[r.segment], v, q)


def test_claimed_quantiles_rank_error(spark, folder):
    claims = read_portfolio(spark, folder).claims.where("claimed_amount is not null")
    groups = {}
    for r in claims.select("cause", "claimed_amount").collect():
        groups.setdefault(r.cause, []).append(r.claimed_amount)
    for r in jobs.approx_claimed_quantiles_by_cause(spark, folder).collect():
        assert r.claims == len(groups[r.cause])
        assert _within_rank(groups[r.cause], r.claimed_p50, 0.5)
        assert _within_rank(groups[r.cause], r.claimed_p95, 0.95)


def test_resolution_days_quantiles_rank_error(spark, folder):
    claims = read_portfolio(spark, folder).claims.where("resolution_days is not null")
    groups = {}
    for r in claims.select("cause", "resolution_days").collect():
        groups.setdefault(r.cause, []).append(r.resolution_days)
    out = jobs.resolution_days_quantiles_by_cause(spark, folder).collect()
    assert {r.cause for r in out} == set(groups)
    for r in out:
        assert r.claims == len(groups[r.cause])
        assert _within_rank(groups[r.cause], r.days_p50, 0.5)
        assert _within_rank(groups[r.cause], r.days_p95, 0.95)


def test_cube_has_every_subtotal_and_counts_holders_once(spark, odd_dir):
    p = read_portfolio(spark, odd_dir)
    cells = approx.portfolio_cells(p.policies, p.claims, p.policyholders)
    found = {(r.line, r.state, r.segment, r.summed_over): r for r in approx.portfolio_totals_cube(cells).collect()}
    total = found[None, None, None, "line,state,segment"]
    assert total.policies == p.policies.count()
    assert abs(total.approx_holders / p.policies.select("customer_id").distinct().count() - 1) < 0.03
    premium = p.policies.groupBy("line").agg({"annual_premium": "sum"}).collect()
    for line, expected in premium:
        assert abs(found[line, None, None, "state,segment"].total_premium - (expected or 0)) < 0.01
    # adding a portfolio to itself doubles the sums, but not the holders; merged sketches estimate a little differently
    twice = approx.portfolio_totals_cube(cells.unionByName(cells)).where("summed_over = 'line,state,segment'").first()
    assert twice.policies == 2 * total.policies and abs(twice.approx_holders / total.approx_holders - 1) < 0.03
